-- Each hour's error rate against that of the 168 hours before.
WITH hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_requests, count(*) FILTER (status >= 400) AS n_errors,
           count(DISTINCT user_id) FILTER (status >= 400) AS n_users_hit
    FROM staging_events
    WHERE ts IS NOT NULL AND status IS NOT NULL
    GROUP BY hour_start
)
SELECT *, n_errors / n_requests AS error_rate,
       sum(n_errors) OVER earlier / sum(n_requests) OVER earlier AS baseline_rate,
       (n_errors >= 5 AND n_errors * sum(n_requests) OVER earlier > 3 * n_requests * sum(n_errors) OVER earlier)
       IS TRUE AS is_spike
FROM hours
WINDOW earlier AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
