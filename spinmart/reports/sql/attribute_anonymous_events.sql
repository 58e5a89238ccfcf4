-- Each anonymous request with the nearest user of its session, within 30 minutes.
SELECT session_id, item_in_session, ts, page,
       (
           SELECT known.user_id
           FROM ${filter_not_null} AS known
           WHERE known.session_id = request.session_id
             AND abs(epoch_us(known.ts) - epoch_us(request.ts)) <= 1800000000
           ORDER BY abs(epoch_us(known.ts) - epoch_us(request.ts)), known.user_id
           LIMIT 1
       ) AS attributed_user_id
FROM staging_events AS request
WHERE user_id IS NULL
