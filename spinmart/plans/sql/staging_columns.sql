-- The columns of both staging tables, with the JSON key that fills each.
WITH declared (table_name, column_no, column_name, kind, width) AS (
    VALUES
        ('staging_events', 1, 'artist_name', 'text', 500),
        ('staging_events', 2, 'auth', 'text', 30),
        ('staging_events', 3, 'first_name', 'text', 50),
        ('staging_events', 4, 'gender', 'text', 1),
        ('staging_events', 5, 'item_in_session', 'int', NULL),
        ('staging_events', 6, 'last_name', 'text', 50),
        ('staging_events', 7, 'length', 'decimal', NULL),
        ('staging_events', 8, 'level', 'text', 4),
        ('staging_events', 9, 'location', 'text', 100),
        ('staging_events', 10, 'method', 'text', 3),
        ('staging_events', 11, 'page', 'text', 40),
        ('staging_events', 12, 'registration', 'decimal', NULL),
        ('staging_events', 13, 'session_id', 'bigint', NULL),
        ('staging_events', 14, 'song', 'text', 300),
        ('staging_events', 15, 'status', 'smallint', NULL),
        ('staging_events', 16, 'ts', 'timestamp', NULL),
        ('staging_events', 17, 'user_agent', 'text', 200),
        ('staging_events', 18, 'user_id', 'bigint', NULL),
        ('staging_songs', 1, 'artist_id', 'text', 18),
        ('staging_songs', 2, 'artist_latitude', 'degrees', NULL),
        ('staging_songs', 3, 'artist_longitude', 'degrees', NULL),
        ('staging_songs', 4, 'artist_location', 'text', 300),
        ('staging_songs', 5, 'artist_name', 'text', 500),
        ('staging_songs', 6, 'song_id', 'text', 18),
        ('staging_songs', 7, 'title', 'text', 300),
        ('staging_songs', 8, 'duration', 'decimal', NULL),
        ('staging_songs', 9, 'year', 'smallint', NULL)
)
SELECT declared.*, CASE table_name WHEN 'staging_events' THEN json_path[4:-3] ELSE column_name END AS json_key
FROM declared JOIN log_jsonpaths USING (column_no)
