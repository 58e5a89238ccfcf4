-- The files with records that each location covers.
SELECT location, file_path, count(*) AS n_records, sum(strlen(body))::BIGINT AS n_bytes
FROM (SELECT file_path, body FROM log_lines UNION ALL SELECT file_path, body FROM song_files)
JOIN (VALUES ('activity/'), ('activity/2021/01/2'), ('catalogue')) AS locations (location)
  ON starts_with(file_path, location)
WHERE regexp_matches(body, '[^ \t\r\n]')
GROUP BY location, file_path
