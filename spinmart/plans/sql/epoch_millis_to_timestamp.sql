-- Each valid log record's time.
SELECT file_path, line_no, ts FROM ${valid_log_records}
