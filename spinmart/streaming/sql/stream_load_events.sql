-- Every valid log record, with its file.
SELECT * EXCLUDE (line_no, delivered_at) FROM ${valid_log_records}
