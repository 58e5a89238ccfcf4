-- Each fact's weekday, from 0 for Sunday.
SELECT start_time, weekday FROM ${build_time}
