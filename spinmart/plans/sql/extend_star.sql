-- An extended star equals one that is built afresh from the staged and the delivered rows together.
WITH all_events AS (
    SELECT * FROM staging_events UNION ALL SELECT * FROM ${load_staging_events}
), all_songs AS (
    SELECT * FROM staging_songs UNION ALL SELECT * FROM ${load_staging_songs}
)
SELECT * FROM (
    WITH staging_events AS (SELECT * FROM all_events), staging_songs AS (SELECT * FROM all_songs)
    SELECT * FROM ${build_star}
)
