-- Each request once.
SELECT DISTINCT * FROM staging_events
