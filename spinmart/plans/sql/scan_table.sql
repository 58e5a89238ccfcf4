-- The staged catalogue, unchanged.
SELECT * FROM staging_songs
