-- Each fact's calendar year.
SELECT start_time, year FROM ${build_time}
