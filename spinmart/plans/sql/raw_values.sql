-- One row per record and staging column: the value as text, and the fault that a load finds in it.
WITH extracted AS (
    SELECT * EXCLUDE (document), document IS NOT NULL AS well_formed, document ->> ('/' || json_key) AS raw
    FROM ${raw_records} JOIN ${staging_columns} USING (table_name)
), trimmed AS (
    SELECT *,
           CASE kind WHEN 'text' THEN rtrim(raw, ' ') ELSE nullif(trim(raw, ' '), '') END AS value,
           CASE WHEN kind <> 'text' AND regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN try_cast(value AS DECIMAL(38, 18)) END AS number
    FROM extracted
), fitted AS (
    SELECT *,
           CASE kind
               WHEN 'decimal' THEN try_cast(number AS DECIMAL(18, 0)) IS NOT NULL
               WHEN 'degrees' THEN try_cast(number AS DECIMAL(7, 4)) IS NOT NULL
               WHEN 'smallint' THEN try_cast(number AS SMALLINT) = number
               WHEN 'int' THEN try_cast(number AS INTEGER) = number
               WHEN 'bigint' THEN try_cast(number AS BIGINT) = number
               WHEN 'timestamp' THEN floor(number) = number AND number BETWEEN -62135596800000 AND 253402300799999
           END AS fits
    FROM trimmed
)
SELECT *,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN kind = 'text' AND strlen(value) > width THEN 'too_wide'
            WHEN kind <> 'text' AND value IS NOT NULL AND fits IS NOT TRUE THEN 'bad_number'
       END AS fault
FROM fitted
