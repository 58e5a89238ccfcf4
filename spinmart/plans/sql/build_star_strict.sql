-- The outcome of five inserts, of which the first with a rejected row ends the run.
WITH steps AS (
    SELECT list_position(['songplay', 'users', 'songs', 'artists', 'time'], table_name) AS step_no, *
    FROM ${build_star}
), failure AS (
    SELECT *, coalesce(min(step_no) FILTER (n_rejected > 0) OVER (), 6) AS failed_at FROM steps
)
SELECT step_no, table_name,
       CASE WHEN step_no < failed_at THEN 'committed'
            WHEN step_no = failed_at THEN 'failed'
            ELSE 'skipped'
       END AS status,
       if(table_name = 'time' AND failed_at = 1, 0, n_rows + n_rejected) AS n_offered,
       n_rejected AS n_violations,
       if(step_no < failed_at, n_rows, 0) AS n_rows
FROM failure
