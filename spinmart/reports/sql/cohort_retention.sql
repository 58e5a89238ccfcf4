-- How many of each month's first-time listeners are active in later months.
WITH members AS (
    SELECT user_id, date_trunc('month', min(start_time))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM past_songplay
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, start_time)::INTEGER AS months_since, cohort_size,
       count(DISTINCT user_id) AS n_users, n_users / cohort_size AS retention
FROM past_songplay JOIN members USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
