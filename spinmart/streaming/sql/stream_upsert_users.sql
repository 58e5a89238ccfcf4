-- Each user's latest details, and the span and number of their requests.
SELECT user_id, first_name, last_name, gender, level, min(ts) OVER (PARTITION BY user_id) AS first_seen,
       ts AS last_seen, count(*) OVER (PARTITION BY user_id) AS n_events
FROM staging_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC, level DESC, last_name DESC, first_name DESC, gender DESC
) = 1
