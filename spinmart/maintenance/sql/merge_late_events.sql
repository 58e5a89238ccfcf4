-- Each event day's rows before and after the delivered log is merged in.
WITH batch AS ${load_staging_events}, tagged AS (
    SELECT ts, 'before' AS tag FROM staging_events
    UNION ALL
    SELECT ts, 'offered' FROM batch
    UNION ALL
    SELECT ts, 'inserted' FROM (SELECT * FROM batch EXCEPT SELECT * FROM staging_events)
)
SELECT ts::DATE AS event_day, count(*) FILTER (tag = 'before') AS n_before,
       count(*) FILTER (tag = 'offered') AS n_offered,
       count(*) FILTER (tag = 'inserted') AS n_inserted, n_before + n_inserted AS n_after
FROM tagged
GROUP BY event_day
