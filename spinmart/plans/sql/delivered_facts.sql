-- The facts that the raw delivery alone yields, without ids.
WITH staging_events AS ${load_staging_events}, staging_songs AS ${load_staging_songs}
SELECT * FROM ${staged_facts}
