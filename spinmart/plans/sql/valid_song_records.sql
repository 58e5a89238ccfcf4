-- The valid catalogue records, with their file and their typed columns.
SELECT file_path, delivered_at, v[1] AS artist_id,
       try_cast(v[2] AS DECIMAL(7, 4)) AS artist_latitude, try_cast(v[3] AS DECIMAL(7, 4)) AS artist_longitude,
       v[4] AS artist_location, v[5] AS artist_name, v[6] AS song_id, v[7] AS title,
       try_cast(v[8] AS DECIMAL(18, 0)) AS duration, try_cast(v[9] AS SMALLINT) AS year
FROM ${checked_records}
WHERE table_name = 'staging_songs' AND reason IS NULL
