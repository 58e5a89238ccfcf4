-- Each week's hundred most played songs.
WITH chart AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS n_plays,
           count(DISTINCT user_id) AS n_users,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id))::INTEGER AS chart_rank
    FROM past_songplay
    GROUP BY week_start, song_id
    QUALIFY chart_rank <= 100
)
SELECT week_start, chart_rank, song_id, title, n_plays, n_users, previous_rank
FROM chart
LEFT JOIN (SELECT week_start + 7 AS week_start, song_id, chart_rank AS previous_rank FROM chart)
    USING (week_start, song_id)
LEFT JOIN (SELECT song_id, min(title) AS title FROM staging_songs GROUP BY song_id) USING (song_id)
