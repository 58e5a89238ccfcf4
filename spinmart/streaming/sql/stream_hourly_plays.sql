-- Plays, listeners and listening time per hour and plan.
SELECT date_trunc('hour', ts) AS hour_start, level, count(*) AS n_plays, count(DISTINCT user_id) AS n_users,
       coalesce(sum(length) FILTER (length > 0), 0)::BIGINT AS total_seconds
FROM staging_events
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY hour_start, level
