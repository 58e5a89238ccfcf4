-- Each valid log record's user id.
SELECT file_path, line_no, user_id FROM ${valid_log_records}
