-- The artist and title pairs with several catalogue rows.
WITH repeated AS (
    SELECT artist_name, title, count(*) AS n_records, count(DISTINCT song_id) AS n_song_ids,
           count(DISTINCT artist_id) AS n_artist_ids
    FROM staging_songs
    WHERE artist_name IS NOT NULL AND title IS NOT NULL
    GROUP BY artist_name, title
    HAVING count(*) > 1
), played AS (
    SELECT *,
           (SELECT count(*) FROM ${filter_equals} WHERE artist_name = repeated.artist_name AND song = title) AS n_plays
    FROM repeated
)
SELECT *, n_plays * (n_records - 1) AS surplus_rows FROM played
