-- Each user's volume, variety, longest streak and favourite artist.
WITH days AS (
    SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS streak
    FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM past_songplay)
), streaks AS (
    SELECT user_id, max(n) AS longest_streak
    FROM (SELECT user_id, count(*) AS n FROM days GROUP BY user_id, streak)
    GROUP BY user_id
), plays AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, artist_id) AS artist_plays FROM past_songplay
)
SELECT user_id, count(*) AS n_plays, count(DISTINCT song_id) AS n_songs, count(DISTINCT artist_id) AS n_artists,
       min(start_time) AS first_play, max(start_time) AS last_play, count(DISTINCT start_time::DATE) AS n_days,
       longest_streak, first(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id,
       max(artist_plays) / count(*) AS top_artist_share
FROM plays JOIN streaks USING (user_id)
GROUP BY user_id, longest_streak
