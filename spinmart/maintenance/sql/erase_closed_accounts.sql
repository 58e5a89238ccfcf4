-- What erasing the closed accounts removes from each table.
WITH stored AS (
    SELECT 'staging_events' AS held_in, user_id FROM staging_events
    UNION ALL SELECT 'past_songplay', user_id FROM past_songplay
    UNION ALL SELECT 'past_users', user_id FROM past_users
), closed AS (
    SELECT DISTINCT user_id AS closed_id FROM staging_events WHERE page = 'Close Account'
)
SELECT table_name, count(held_in) AS n_before, count(closed_id) AS n_deleted, n_before - n_deleted AS n_after,
       count(DISTINCT closed_id) AS n_users
FROM (VALUES ('staging_events'), ('past_songplay'), ('past_users')) AS names (table_name)
LEFT JOIN stored ON held_in = table_name
LEFT JOIN closed ON closed_id = user_id
GROUP BY table_name
