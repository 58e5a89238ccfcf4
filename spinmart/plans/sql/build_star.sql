-- The rows, distinct keys and rejected rows of each star table.
WITH facts AS ${staged_facts}
SELECT 'songplay' AS table_name, count(*) AS n_rows, count(*) AS n_keys,
       (SELECT count(*) FROM ${join_inner_two_keys}) - count(*) AS n_rejected
FROM facts
UNION ALL
SELECT 'users', count(*), count(DISTINCT user_id), 0 FROM ${build_users}
UNION ALL
SELECT 'songs', count(*), count(DISTINCT song_id), (SELECT count(*) FROM staging_songs) - count(*) FROM ${build_songs}
UNION ALL
SELECT 'artists', count(*), count(DISTINCT artist_id), (SELECT count(*) FROM ${distinct_rows}) - count(*)
FROM ${build_artists}
UNION ALL
SELECT 'time', count(*), count(DISTINCT start_time), 0 FROM facts
