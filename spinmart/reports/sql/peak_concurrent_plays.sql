-- The greatest load in each hour, at the instants when plays start.
WITH plays AS (
    SELECT epoch_us(ts)::HUGEINT AS began, began + length::HUGEINT * 1000000 AS ended
    FROM ${filter_equals}
    WHERE ts IS NOT NULL AND length > 0
), loads AS (
    SELECT moment, change, sum(change) OVER (ORDER BY moment) AS running
    FROM (SELECT began AS moment, 1 AS change FROM plays UNION ALL SELECT ended, -1 FROM plays)
), starts AS (
    SELECT make_timestamp(moment::BIGINT) AS ts, running FROM loads WHERE change = 1
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_started, max(running)::BIGINT AS peak_plays,
       first(ts ORDER BY running DESC, ts) AS peak_at
FROM starts
GROUP BY hour_start
