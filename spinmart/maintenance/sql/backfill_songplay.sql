-- The facts of plays that only the delivered catalogue matches.
WITH missed AS (
    SELECT * FROM ${filter_equals} AS play
    ANTI JOIN staging_songs AS listed ON listed.artist_name = play.artist_name AND listed.title = play.song
)
SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM missed JOIN ${load_staging_songs} AS delivered ON delivered.artist_name = missed.artist_name AND title = song
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
