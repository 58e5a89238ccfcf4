-- One row per logged session.
SELECT user_id, session_id, count(*) AS n_requests, count(*) FILTER (page = 'NextSong') AS n_plays,
       count(*) FILTER (status >= 400) AS n_errors, min(ts) AS started, max(ts) AS ended,
       first(page ORDER BY ts, item_in_session, page) AS entry_page,
       coalesce(max(item_in_session)::BIGINT - min(item_in_session) + 1 - count(DISTINCT item_in_session), 0)
           AS n_missing
FROM staging_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_id, session_id
