-- The facts that staging yields. Their ids are the writer's choice, and are left out.
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM ${join_inner_two_keys}
WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
