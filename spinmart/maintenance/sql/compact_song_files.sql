-- Every catalogue file that is not blank, unchanged.
SELECT file_path, delivered_at, body, strlen(body) AS n_bytes FROM song_files WHERE regexp_matches(body, '[^ \t\r\n]')
