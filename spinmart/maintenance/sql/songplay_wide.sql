-- Each fact with the most frequent details of its user, song and artist.
WITH people AS (
    SELECT user_id, first_name, last_name, gender FROM past_users GROUP BY user_id, first_name, last_name, gender
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, first_name, last_name, gender) = 1
), titles AS (
    SELECT song_id, title, duration FROM staging_songs GROUP BY song_id, title, duration
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, title, duration) = 1
), credits AS (
    SELECT artist_id, artist_name FROM staging_songs GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
)
SELECT songplay_id, start_time, date_trunc('month', start_time)::DATE AS play_month, user_id, first_name, last_name,
       gender, level, song_id, title, duration, artist_id, artist_name
FROM past_songplay
LEFT JOIN people USING (user_id)
LEFT JOIN titles USING (song_id)
LEFT JOIN credits USING (artist_id)
