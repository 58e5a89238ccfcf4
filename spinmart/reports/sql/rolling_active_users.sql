-- Distinct listeners in the 1, 7 and 28 days up to each active day.
WITH active AS (
    SELECT DISTINCT user_id, start_time::DATE AS day, (min(start_time) OVER (PARTITION BY user_id))::DATE AS first_day
    FROM past_songplay
)
SELECT play_day,
       count(DISTINCT user_id) FILTER (day = play_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > play_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = play_day) AS new_users,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS play_day FROM active) JOIN active ON day BETWEEN play_day - 27 AND play_day
GROUP BY play_day
