-- Each user's visits, divided by pauses of over 30 minutes.
WITH marked AS (
    SELECT user_id, ts, page, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM staging_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM marked
)
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS n_requests,
       count(*) FILTER (page = 'NextSong') AS n_plays
FROM numbered
GROUP BY user_id, visit_no
