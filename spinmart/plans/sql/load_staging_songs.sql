-- The rows that a load of the raw catalogue stores.
SELECT * EXCLUDE (file_path, delivered_at) FROM ${valid_song_records}
