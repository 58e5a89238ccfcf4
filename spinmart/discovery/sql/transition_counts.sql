-- How often each song is directly followed by each other song in a session.
WITH plays AS (
    SELECT user_id, session_id, start_time, min(song_id) AS song_id
    FROM past_songplay
    WHERE session_id IS NOT NULL
    GROUP BY user_id, session_id, start_time
), steps AS (
    SELECT song_id, lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time) AS next_song_id FROM plays
)
SELECT song_id, next_song_id, count(*) AS n_transitions
FROM steps
WHERE song_id <> next_song_id
GROUP BY song_id, next_song_id
