-- One row per song id, from its last delivered record or else its greatest staged row.
WITH staged AS (
    SELECT song_id, struct_pack(title, artist_id, year, duration) AS earlier
    FROM ${build_songs}
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY year DESC, duration DESC, title DESC, artist_id DESC) = 1
), delivered AS (
    SELECT song_id, struct_pack(title, artist_id, year, duration) AS later
    FROM ${valid_song_records}
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered_at DESC, file_path DESC) = 1
)
SELECT song_id, unnest(coalesce(later, earlier)),
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN later IS NULL THEN 'kept'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged'
            ELSE 'updated'
       END AS outcome
FROM staged FULL JOIN delivered USING (song_id)
