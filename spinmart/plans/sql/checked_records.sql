-- One row per record: its values in column order, and its first fault if it is invalid.
SELECT table_name, file_path, line_no, delivered_at,
       list(value ORDER BY column_no) AS v,
       arg_min(fault, column_no) AS reason,
       arg_min(column_name, column_no) FILTER (fault <> 'malformed') AS column_name
FROM ${raw_values}
GROUP BY table_name, file_path, line_no, delivered_at
