-- The artist ids that chains of shared names connect.
WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS artist_name FROM staging_songs WHERE artist_id IS NOT NULL
), reachable (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reachable.artist_id, namesake.artist_id
    FROM reachable
    JOIN credits ON credits.artist_id = reached
    JOIN credits AS namesake ON namesake.artist_name = credits.artist_name
)
SELECT artist_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY artist_id
