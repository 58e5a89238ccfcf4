-- The ids in the facts that no dimension source knows.
WITH unknown (column_name, key_value, start_time) AS (
    SELECT 'user_id', user_id::VARCHAR, start_time FROM past_songplay ANTI JOIN past_users USING (user_id)
    UNION ALL SELECT 'song_id', song_id, start_time FROM past_songplay ANTI JOIN staging_songs USING (song_id)
    UNION ALL SELECT 'artist_id', artist_id, start_time FROM past_songplay ANTI JOIN staging_songs USING (artist_id)
)
SELECT column_name, key_value, count(*) AS n_facts, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM unknown
GROUP BY column_name, key_value
