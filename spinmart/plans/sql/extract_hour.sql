-- Each fact's hour.
SELECT start_time, hour FROM ${build_time}
