-- How often the next play starts before a song's middle.
WITH plays AS (
    SELECT * FROM ${filter_and} WHERE session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT play.artist_name, play.song, count(*) AS n_judged,
       count(*) FILTER (epoch_us(follower.ts) - epoch_us(play.ts) < play.length::HUGEINT * 500000) AS n_skipped,
       n_skipped / n_judged AS skip_rate
FROM plays AS play
ASOF JOIN plays AS follower
  ON follower.user_id = play.user_id AND follower.session_id = play.session_id AND play.ts < follower.ts
WHERE play.artist_name IS NOT NULL AND play.song IS NOT NULL AND play.length > 0
GROUP BY play.artist_name, play.song
