-- The ids that the artist dimension holds more than once.
SELECT artist_id, count(*) AS n_rows FROM ${build_artists} GROUP BY artist_id HAVING count(*) > 1
