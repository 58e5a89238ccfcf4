-- The values that repeat in the star's primary keys.
WITH keys (table_name, key_value) AS (
    SELECT 'songplay', songplay_id::VARCHAR FROM past_songplay
    UNION ALL SELECT 'users', user_id::VARCHAR FROM past_users
    UNION ALL SELECT 'songs', song_id FROM ${build_songs}
    UNION ALL SELECT 'artists', artist_id FROM ${build_artists}
    UNION ALL SELECT 'time', epoch_us(start_time)::VARCHAR FROM past_songplay
)
SELECT table_name, key_value, count(*) AS n_rows FROM keys GROUP BY table_name, key_value HAVING count(*) > 1
