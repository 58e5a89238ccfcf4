-- Each fact's day of the month.
SELECT start_time, day FROM ${build_time}
