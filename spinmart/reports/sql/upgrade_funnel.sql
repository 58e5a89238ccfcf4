-- Each week's users who view the plans, check out and upgrade within 168 hours.
WITH entrants AS (
    SELECT user_id AS entrant, min(ts) AS entered, min(ts) + INTERVAL 168 HOUR AS deadline
    FROM staging_events
    WHERE page = 'Plans' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id
), checkouts AS (
    SELECT *,
           (SELECT min(ts) FROM staging_events WHERE user_id = entrant AND page = 'Checkout' AND ts >= entered) AS paid
    FROM entrants
), upgrades AS (
    SELECT *,
           (SELECT min(ts) FROM staging_events WHERE user_id = entrant AND page = 'Upgraded' AND ts >= paid) AS upgraded
    FROM checkouts
)
SELECT date_trunc('week', entered)::DATE AS week_start, count(*) AS n_entered,
       count(*) FILTER (paid <= deadline) AS n_checked_out, count(*) FILTER (upgraded <= deadline) AS n_upgraded,
       n_upgraded / n_entered AS conversion
FROM upgrades
GROUP BY week_start
