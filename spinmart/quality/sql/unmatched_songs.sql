-- The played songs that the catalogue lacks.
SELECT artist_name, song,
       if(artist_name IN (SELECT artist_name FROM staging_songs), 'unknown_title', 'unknown_artist') AS reason,
       count(*) AS n_plays, count(DISTINCT user_id) AS n_users, max(ts) AS last_played
FROM ${filter_equals} ANTI JOIN (SELECT artist_name, title AS song FROM staging_songs) USING (artist_name, song)
WHERE artist_name IS NOT NULL AND song IS NOT NULL
GROUP BY artist_name, song
