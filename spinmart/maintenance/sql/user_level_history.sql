-- Each user's unbroken periods on one plan.
WITH observations AS (
    SELECT user_id, ts, max(level) AS level
    FROM (SELECT user_id, ts, level FROM staging_events UNION ALL SELECT user_id, start_time, level FROM past_songplay)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id, ts
), changes AS (
    SELECT * FROM observations QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version, level, ts AS valid_from,
       lead(ts) OVER history AS valid_to, lead(ts) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY ts)
