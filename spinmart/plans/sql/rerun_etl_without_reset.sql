-- A second run doubles staging and builds from all of it, so its match yields four times the facts.
WITH growth (table_name, factor) AS (
    VALUES ('staging_events', 2), ('staging_songs', 2), ('songplay', 5), ('users', 3), ('songs', 3),
           ('artists', 2), ('time', 6)
), runs AS (
    SELECT unnest([1, 2]) AS run_no, table_name, unnest([n_rows, n_rows * factor]) AS n_rows
    FROM ${counts_after_one_run} JOIN growth USING (table_name)
)
SELECT *, if(table_name = 'songplay', n_rows, NULL) AS n_ids FROM runs
