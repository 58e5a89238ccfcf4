-- The offered rows that lack each required column.
SELECT 'songplay' AS table_name, unnest(['start_time', 'user_id', 'song_id', 'artist_id']) AS column_name,
       count(*) AS n_offered,
       count(*) - unnest([count(start_time), count(user_id), count(song_id), count(artist_id)]) AS n_null
FROM ${join_inner_two_keys}
UNION ALL
SELECT 'songs', unnest(['song_id', 'artist_id']), count(*), count(*) - unnest([count(song_id), count(artist_id)])
FROM staging_songs
UNION ALL
SELECT 'artists', 'artist_id', count(*), count(*) - count(artist_id) FROM ${distinct_rows}
