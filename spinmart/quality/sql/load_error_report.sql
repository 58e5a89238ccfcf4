-- Every invalid record with its first fault.
SELECT table_name, file_path, line_no, reason, column_name, body
FROM ${checked_records} JOIN ${raw_records} USING (table_name, file_path, line_no)
WHERE reason IS NOT NULL
