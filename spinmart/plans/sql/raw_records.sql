-- Every record of both sources. Its document is null unless it is one JSON object without repeated keys.
WITH bodies AS (
    SELECT 'staging_events' AS table_name, file_path, line_no, delivered_at, body FROM log_lines
    UNION ALL
    SELECT 'staging_songs', file_path, 1, delivered_at, body FROM song_files
), objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM bodies
    WHERE regexp_matches(body, '[^ \t\r\n]')
)
SELECT * EXCLUDE (object),
       CASE WHEN (SELECT count(*) = count(DISTINCT fullkey) FROM json_tree(object)) THEN object END AS document
FROM objects
