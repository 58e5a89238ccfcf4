-- Each artist's ten nearest by the Jaccard index of their sessions.
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS n_sessions
    FROM (SELECT DISTINCT user_id, session_id, artist_id FROM past_songplay WHERE session_id IS NOT NULL)
), pairs AS (
    SELECT one.artist_id, other.artist_id AS similar_artist_id, count(*) AS n_shared,
           count(*) / (one.n_sessions + other.n_sessions - count(*)) AS jaccard
    FROM heard AS one JOIN heard AS other USING (user_id, session_id)
    WHERE one.artist_id <> other.artist_id
    GROUP BY one.artist_id, other.artist_id, one.n_sessions, other.n_sessions
    HAVING count(*) >= 2
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY jaccard DESC, similar_artist_id))::INTEGER AS similar_rank,
       similar_artist_id, n_shared, jaccard
FROM pairs
QUALIFY similar_rank <= 10
