-- The seven tables after a run over all records, against a run over those of the other days alone.
WITH other_lines AS (SELECT * FROM log_lines WHERE delivered_at::DATE <> DATE '2021-02-01'),
     other_files AS (SELECT * FROM song_files WHERE delivered_at::DATE <> DATE '2021-02-01')
SELECT table_name, whole.n_rows AS n_before, whole.n_rows - rest.n_rows AS n_removed, rest.n_rows, rest.n_keys
FROM ${counts_after_one_run} AS whole
JOIN (
    WITH log_lines AS (FROM other_lines), song_files AS (FROM other_files) FROM ${counts_after_one_run}
) AS rest USING (table_name)
