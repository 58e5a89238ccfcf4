-- Each artist id's most frequent pair of possible coordinates.
SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
FROM staging_songs
WHERE artist_id IS NOT NULL AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
GROUP BY artist_id, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1
