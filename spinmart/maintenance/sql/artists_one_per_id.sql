-- One row per artist id, by the vote of its records.
WITH votes AS (
    SELECT *,
           count(*) OVER (PARTITION BY artist_id, artist_name) AS name_votes,
           count(*) OVER (PARTITION BY artist_id, artist_location) AS location_votes
    FROM staging_songs
    WHERE artist_id IS NOT NULL
)
SELECT artist_id,
       first(artist_name ORDER BY name_votes DESC, artist_name) FILTER (artist_name <> '') AS name,
       first(artist_location ORDER BY location_votes DESC, artist_location) FILTER (artist_location <> '') AS location,
       latitude, longitude, count(*) AS n_records, count(DISTINCT nullif(artist_name, '')) AS n_names
FROM votes LEFT JOIN ${artist_positions} USING (artist_id)
GROUP BY artist_id, latitude, longitude
