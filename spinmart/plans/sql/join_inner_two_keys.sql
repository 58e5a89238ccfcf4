-- Every pair of a play and a catalogue row of the same artist name and title.
SELECT artist_name, song, ts AS start_time, user_id, level, session_id, location, user_agent, song_id, artist_id
FROM ${filter_equals}
JOIN (SELECT artist_name, title AS song, song_id, artist_id FROM staging_songs) USING (artist_name, song)
