-- Each artist's listening on one day, and their plays on the same weekday before.
WITH facts AS ${staged_facts},
     durations AS (SELECT song_id, max(duration) AS seconds FROM ${build_songs} WHERE duration > 0 GROUP BY song_id)
SELECT artist_id,
       (SELECT min(name) FROM ${build_artists} AS artists WHERE artists.artist_id = today.artist_id) AS artist_name,
       count(*) AS n_plays, count(DISTINCT user_id) AS n_users, count(DISTINCT song_id) AS n_songs,
       coalesce(sum(seconds), 0)::BIGINT AS total_seconds,
       (SELECT count(*) FROM facts WHERE facts.artist_id = today.artist_id AND start_time::DATE = DATE '2021-01-07')
           AS plays_week_before
FROM facts AS today LEFT JOIN durations USING (song_id)
WHERE start_time::DATE = DATE '2021-01-14'
GROUP BY artist_id
