-- Each fact's ISO-8601 week.
SELECT start_time, week FROM ${build_time}
