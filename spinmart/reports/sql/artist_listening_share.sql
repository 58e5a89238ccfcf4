-- Each artist's monthly share of listening time, pooled and per listener.
WITH durations AS (
    SELECT song_id, max(duration)::BIGINT AS seconds FROM staging_songs WHERE duration > 0 GROUP BY song_id
), plays AS (
    SELECT date_trunc('month', start_time)::DATE AS play_month, artist_id, seconds,
           seconds / sum(seconds) OVER (PARTITION BY play_month) AS pooled,
           seconds / sum(seconds) OVER (PARTITION BY play_month, user_id)
           / count(DISTINCT user_id) OVER (PARTITION BY play_month) AS per_listener
    FROM past_songplay JOIN durations USING (song_id)
)
SELECT play_month, artist_id, count(*) AS n_plays, sum(seconds)::BIGINT AS total_seconds,
       sum(pooled) AS pooled_share, sum(per_listener) AS listener_share
FROM plays
GROUP BY play_month, artist_id
