-- One row per distinct description of an artist with an id.
SELECT * FROM ${distinct_rows} WHERE artist_id IS NOT NULL
