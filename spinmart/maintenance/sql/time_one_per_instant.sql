-- The calendar fields of each distinct fact timestamp.
SELECT DISTINCT * FROM ${build_time}
