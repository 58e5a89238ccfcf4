-- When each event day's records arrived.
SELECT ts::DATE AS event_day, delivered_at::DATE AS delivery_day, count(*) AS n_records,
       max(epoch_us(delivered_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds,
       sum(count(*)) OVER (PARTITION BY event_day ORDER BY delivery_day)
       / sum(count(*)) OVER (PARTITION BY event_day) AS complete_share
FROM ${valid_log_records}
WHERE ts IS NOT NULL
GROUP BY event_day, delivery_day
