-- The outcome of each day's two all-or-nothing loads.
WITH counted AS (
    SELECT delivered_at::DATE AS delivery_day,
           count(*) FILTER (table_name = 'staging_events') AS log_records,
           count(reason) FILTER (table_name = 'staging_events') AS log_invalid,
           count(*) FILTER (table_name = 'staging_songs') AS song_records,
           count(reason) FILTER (table_name = 'staging_songs') AS song_invalid
    FROM (SELECT delivered_at FROM log_lines UNION SELECT delivered_at FROM song_files)
    LEFT JOIN ${checked_records} USING (delivered_at)
    GROUP BY delivery_day
), loads (delivery_day, table_name, status, n_records, n_invalid) AS (
    SELECT delivery_day, 'staging_events', if(log_invalid > 0, 'failed', 'committed'), log_records, log_invalid
    FROM counted
    UNION ALL
    SELECT delivery_day, 'staging_songs',
           CASE WHEN log_invalid > 0 THEN 'skipped' WHEN song_invalid > 0 THEN 'failed' ELSE 'committed' END,
           song_records, song_invalid
    FROM counted
)
SELECT *, if(status = 'committed', n_records, 0) AS n_loaded FROM loads
