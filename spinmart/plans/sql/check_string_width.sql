-- Each well-formed log record with the first column that its text overflows.
SELECT file_path, line_no, arg_min(column_name, column_no) FILTER (fault = 'too_wide') AS too_wide_column
FROM ${raw_values}
WHERE table_name = 'staging_events' AND well_formed
GROUP BY file_path, line_no
