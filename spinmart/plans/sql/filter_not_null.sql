-- The requests of known users.
SELECT * FROM staging_events WHERE user_id IS NOT NULL
