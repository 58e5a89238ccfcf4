-- Each play once, with the recording closest to it in length.
WITH plays AS (
    SELECT row_number() OVER () AS play_no, * FROM ${filter_and} WHERE ts IS NOT NULL
)
SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       count(DISTINCT song_id) OVER (PARTITION BY play_no) AS n_recordings
FROM plays
LEFT JOIN staging_songs AS listed
  ON listed.artist_name = plays.artist_name AND title = song AND song_id IS NOT NULL AND artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_no ORDER BY abs(duration::HUGEINT - length::HUGEINT), song_id, artist_id
) = 1
