-- The ten most played songs of each 24-hour window.
SELECT time_bucket(INTERVAL 6 HOUR, ts) - to_hours(back) AS window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_name, song))::INTEGER AS song_rank,
       artist_name, song, count(*) AS n_plays
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM staging_events)
WHERE page = 'NextSong' AND ts IS NOT NULL AND artist_name IS NOT NULL AND song IS NOT NULL
GROUP BY window_start, artist_name, song
QUALIFY song_rank <= 10
