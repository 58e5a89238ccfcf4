-- Each text column's delivered values against its width.
SELECT table_name, column_name, width, count(value) AS n_values, max(strlen(value))::INTEGER AS max_bytes,
       count(*) FILTER (strlen(value) > width) AS n_too_wide
FROM ${staging_columns} LEFT JOIN ${raw_values} USING (table_name, column_name, width)
WHERE width IS NOT NULL
GROUP BY table_name, column_name, width
