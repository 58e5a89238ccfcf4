-- The plays of known users.
SELECT * FROM staging_events WHERE page = 'NextSong' AND user_id IS NOT NULL
