-- Every pair of users with ten songs or more whose sets of songs have a Jaccard index of at least a half.
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_songs
    FROM (SELECT DISTINCT user_id, artist_name, song FROM ${filter_and})
    WHERE artist_name IS NOT NULL AND song IS NOT NULL
    QUALIFY n_songs >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       count(*) / (a.n_songs + b.n_songs - count(*)) AS jaccard
FROM heard AS a JOIN heard AS b USING (artist_name, song)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n_songs, b.n_songs
HAVING jaccard >= 0.5
