-- How many records each load stores and rejects.
SELECT table_name, count(file_path) - count(reason) AS n_rows, count(reason) AS n_rejected
FROM (VALUES ('staging_events'), ('staging_songs')) AS loads (table_name)
LEFT JOIN ${checked_records} USING (table_name)
GROUP BY table_name
