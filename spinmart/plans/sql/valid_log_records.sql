-- The valid log records, with their place and their typed columns.
SELECT file_path, line_no, delivered_at,
       v[1] AS artist_name, v[2] AS auth, v[3] AS first_name, v[4] AS gender,
       try_cast(v[5] AS INTEGER) AS item_in_session, v[6] AS last_name,
       try_cast(v[7] AS DECIMAL(18, 0)) AS length, v[8] AS level, v[9] AS location, v[10] AS method,
       v[11] AS page, try_cast(v[12] AS DECIMAL(18, 0)) AS registration,
       try_cast(v[13] AS BIGINT) AS session_id, v[14] AS song, try_cast(v[15] AS SMALLINT) AS status,
       epoch_ms(try_cast(v[16] AS BIGINT)) AS ts, v[17] AS user_agent, try_cast(v[18] AS BIGINT) AS user_id
FROM ${checked_records}
WHERE table_name = 'staging_events' AND reason IS NULL
