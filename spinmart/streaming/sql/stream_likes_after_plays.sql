-- Each play with the likes of its session in the next five minutes.
SELECT user_id, session_id, play.ts AS played_at, liked.ts AS liked_at, play.artist_name, play.song
FROM staging_events AS play JOIN staging_events AS liked USING (user_id, session_id)
WHERE play.page = 'NextSong' AND liked.page = 'Like' AND liked.ts BETWEEN play.ts AND play.ts + INTERVAL 5 MINUTE
