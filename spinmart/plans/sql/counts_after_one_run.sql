-- The counts of all seven tables after one run over the raw delivery.
WITH staging_events AS ${load_staging_events}, staging_songs AS ${load_staging_songs}
SELECT * FROM ${build_star}
UNION ALL BY NAME
SELECT * FROM ${load_staging}
