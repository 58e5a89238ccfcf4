-- The facts of plays whose user comes from their session, or whose song is found under its plain spelling.
WITH plays AS (
    SELECT *, coalesce(user_id, (
        SELECT arg_min(known.user_id, (abs(epoch_us(known.ts) - epoch_us(play.ts)), known.user_id))
        FROM staging_events AS known
        WHERE play.user_id IS NULL AND known.user_id IS NOT NULL AND known.session_id = play.session_id
          AND known.ts BETWEEN play.ts - INTERVAL 30 MINUTE AND play.ts + INTERVAL 30 MINUTE
    )) AS listener
    FROM staging_events AS play
    WHERE page = 'NextSong' AND ts IS NOT NULL
), names AS (
    -- DuckDB's lower() does not know that a sigma has a form of its own at the end of a word.
    SELECT *, [
        trim(regexp_replace(lower(regexp_replace(nfc_normalize(part), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), ' +', ' ', 'g'), ' ')
        FOR part IN [artist_name, song]
    ] AS plain
    FROM (SELECT artist_name, song FROM plays UNION SELECT artist_name, title FROM staging_songs)
    WHERE artist_name IS NOT NULL AND song IS NOT NULL
), listed AS (
    FROM (SELECT artist_name, title AS song, song_id, artist_id FROM staging_songs) JOIN names USING (artist_name, song)
), matches AS (
    SELECT artist_name, song, song_id, artist_id, NULL AS repair FROM listed
    UNION ALL
    SELECT unlisted.artist_name, unlisted.song, min(song_id), min(artist_id), 'spelling'
    FROM (FROM names ANTI JOIN listed USING (artist_name, song)) AS unlisted JOIN listed USING (plain)
    WHERE song_id IS NOT NULL
    GROUP BY unlisted.artist_name, unlisted.song
    HAVING count(DISTINCT song_id) = 1
)
SELECT ts AS start_time, listener AS user_id, level, song_id, artist_id, session_id, location, user_agent,
       concat_ws(' and ', CASE WHEN plays.user_id IS NULL THEN 'session' END, repair) AS recovered_by
FROM plays JOIN matches USING (artist_name, song)
WHERE recovered_by <> '' AND listener IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
