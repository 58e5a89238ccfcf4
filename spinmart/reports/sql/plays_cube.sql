-- Plays and listeners by every subset of month, plan and gender.
WITH genders AS (
    SELECT user_id, gender FROM past_users WHERE gender IS NOT NULL GROUP BY user_id, gender
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, gender) = 1
), plays AS (
    SELECT date_trunc('month', start_time)::DATE AS play_month, level, gender, user_id
    FROM past_songplay LEFT JOIN genders USING (user_id)
)
SELECT grouping(play_month, level, gender)::INTEGER AS rolled_up, play_month, level, gender,
       count(*) AS n_plays, count(DISTINCT user_id) AS n_users
FROM plays
GROUP BY CUBE (play_month, level, gender)
HAVING count(*) > 0
