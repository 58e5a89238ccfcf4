-- The stored facts, followed by the staged ones under the next ids.
SELECT * FROM past_songplay
UNION ALL
SELECT (SELECT coalesce(max(songplay_id), -1) FROM past_songplay)
       + row_number() OVER (ORDER BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent),
       *
FROM ${staged_facts}
