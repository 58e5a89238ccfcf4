-- Each change of plan with the user's last play and the plays of the 168 hours before.
WITH changes AS (
    SELECT DISTINCT user_id, ts, page
    FROM ${filter_not_null}
    WHERE page IN ('Upgraded', 'Downgraded', 'Close Account') AND ts IS NOT NULL
)
SELECT changes.user_id, changes.ts, changes.page, max(play.ts) AS played_at,
       first(artist_name ORDER BY play.ts DESC, artist_name, song) AS artist_name,
       first(song ORDER BY play.ts DESC, artist_name, song) AS song,
       count(*) FILTER (play.ts >= changes.ts - INTERVAL 168 HOUR) AS n_recent_plays
FROM changes LEFT JOIN ${filter_equals} AS play ON play.user_id = changes.user_id AND play.ts < changes.ts
GROUP BY changes.user_id, changes.ts, changes.page
