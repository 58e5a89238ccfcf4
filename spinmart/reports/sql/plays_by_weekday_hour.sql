-- Plays and listeners in each hour of the week.
SELECT (cell // 24)::SMALLINT AS weekday, (cell % 24)::SMALLINT AS hour, count(songplay_id) AS n_plays,
       count(*) FILTER (level = 'paid') AS n_paid, count(DISTINCT user_id) AS n_users
FROM range(168) AS grid (cell) LEFT JOIN past_songplay ON cell = dayofweek(start_time) * 24 + hour(start_time)
GROUP BY cell
