-- Each fact with the period of its user's plan history that holds it.
SELECT songplay_id, user_id, start_time, version, history.level AS period_level, valid_from
FROM past_songplay JOIN ${user_level_history} AS history USING (user_id)
WHERE valid_from <= start_time AND (is_current OR start_time < valid_to)
