-- The users who start a play while one of theirs runs elsewhere.
WITH plays AS (
    SELECT DISTINCT user_id, ts, length, location
    FROM ${filter_and}
    WHERE ts IS NOT NULL AND length > 0 AND location IS NOT NULL
), judged AS (
    SELECT *,
           EXISTS (
               SELECT * FROM plays AS other
               WHERE other.user_id = play.user_id AND other.location <> play.location AND other.ts <= play.ts
                 AND epoch_us(play.ts) - epoch_us(other.ts) < other.length::HUGEINT * 1000000
           ) AS clashes
    FROM plays AS play
)
SELECT user_id, count(*) AS n_plays, count(DISTINCT location) AS n_locations,
       count(*) FILTER (clashes) AS n_clashing, min(ts) FILTER (clashes) AS first_clash
FROM judged
GROUP BY user_id
HAVING n_clashing > 0
