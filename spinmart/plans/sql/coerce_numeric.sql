-- Each valid catalogue record's numbers.
SELECT file_path, artist_latitude, artist_longitude, duration, year FROM ${valid_song_records}
