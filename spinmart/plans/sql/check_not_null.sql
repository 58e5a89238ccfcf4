-- Each offered song with the first required column that it lacks.
SELECT song_id, title, artist_id, year, duration,
       CASE WHEN song_id IS NULL THEN 'song_id' WHEN artist_id IS NULL THEN 'artist_id' END AS missing_column
FROM staging_songs
