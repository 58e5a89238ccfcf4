-- Each log column's nulls, distinct values, skew and longest text.
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(max(n) FILTER (value IS NULL), 0) AS n_null,
       count(value) AS n_distinct, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       (max(strlen(value)) FILTER (kind = 'text'))::INTEGER AS max_bytes
FROM ${staging_columns} LEFT JOIN counts USING (column_name)
WHERE table_name = 'staging_events'
GROUP BY column_name
