-- The requests that are plays.
SELECT * FROM staging_events WHERE page = 'NextSong'
