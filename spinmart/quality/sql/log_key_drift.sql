-- Each day's top-level log keys and the types of their values.
SELECT delivered_at::DATE AS delivery_day, entry.key AS json_key,
       entry.key IN (SELECT json_path[4:-3] FROM log_jsonpaths) AS is_mapped,
       count(*) AS n_records,
       count(*) FILTER (entry.type = 'VARCHAR') AS n_strings,
       count(*) FILTER (entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_numbers,
       count(*) FILTER (entry.type = 'NULL') AS n_nulls
FROM ${raw_records}, json_each(document) AS entry
WHERE table_name = 'staging_events'
GROUP BY delivery_day, entry.key
