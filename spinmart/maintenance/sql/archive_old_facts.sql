-- Per month, the facts before and from the retention date. Every kept fact has one time row.
SELECT date_trunc('month', start_time)::DATE AS play_month,
       count(*) FILTER (is_old) AS n_archived, count(*) FILTER (NOT is_old) AS n_kept, n_kept AS n_time,
       max(start_time) FILTER (is_old) AS last_archived, min(start_time) FILTER (NOT is_old) AS first_kept
FROM (SELECT start_time, start_time < TIMESTAMP '2020-05-15' AS is_old FROM past_songplay)
GROUP BY play_month
