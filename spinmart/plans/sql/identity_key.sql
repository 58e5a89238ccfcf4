-- The stored facts numbered from 0 in the order of their values.
SELECT row_number() OVER (ORDER BY start_time, user_id, level, song_id, artist_id, session_id, location, user_agent)
       - 1 AS songplay_id,
       * EXCLUDE (songplay_id)
FROM past_songplay
