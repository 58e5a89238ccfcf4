-- Each plan's plays by release decade.
WITH decades AS (
    SELECT song_id, (max(year) // 10 * 10)::INTEGER AS decade FROM staging_songs WHERE year > 0 GROUP BY song_id
)
SELECT level, decade, count(*) AS n_plays, count(DISTINCT song_id) AS n_songs,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS play_share
FROM past_songplay LEFT JOIN decades USING (song_id)
GROUP BY level, decade
