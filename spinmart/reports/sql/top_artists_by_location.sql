-- The five artists with the most listeners in each location.
WITH names AS (
    SELECT artist_id, artist_name FROM staging_songs WHERE artist_name IS NOT NULL GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
), counts AS (
    SELECT location, artist_id, count(DISTINCT user_id) AS n_users, count(*) AS n_plays
    FROM past_songplay
    GROUP BY location, artist_id
)
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY n_users DESC, n_plays DESC, artist_id))::INTEGER
           AS artist_rank,
       artist_id, artist_name, n_users, n_plays
FROM counts LEFT JOIN names USING (artist_id)
QUALIFY artist_rank <= 5
