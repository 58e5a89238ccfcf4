-- The rows that a load of the raw log stores.
SELECT * EXCLUDE (file_path, line_no, delivered_at) FROM ${valid_log_records}
