-- The pairs and triples of songs in at least five sessions.
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) / n_all AS support
    FROM (
        SELECT DISTINCT user_id, session_id, song_id, count(DISTINCT (user_id, session_id)) OVER () AS n_all
        FROM past_songplay
        WHERE session_id IS NOT NULL
    )
)
SELECT a.song_id AS song_1, b.song_id AS song_2, NULL AS song_3, count(*) AS n_sessions,
       count(*) / any_value(a.n_all * a.support * b.support) AS lift
FROM heard AS a JOIN heard AS b USING (user_id, session_id)
WHERE a.song_id < b.song_id
GROUP BY a.song_id, b.song_id
HAVING count(*) >= 5
UNION ALL
SELECT a.song_id, b.song_id, c.song_id, count(*), count(*) / any_value(a.n_all * a.support * b.support * c.support)
FROM heard AS a JOIN heard AS b USING (user_id, session_id) JOIN heard AS c USING (user_id, session_id)
WHERE a.song_id < b.song_id AND b.song_id < c.song_id
GROUP BY a.song_id, b.song_id, c.song_id
HAVING count(*) >= 5
