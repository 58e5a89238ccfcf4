-- Each fact's month.
SELECT start_time, month FROM ${build_time}
