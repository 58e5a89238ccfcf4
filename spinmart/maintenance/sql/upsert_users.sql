-- One row per user, from their latest play or else their most frequent stored row.
WITH latest AS (
    SELECT user_id, first_name, last_name, gender, level
    FROM staging_events
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC, level DESC, last_name DESC, first_name DESC, gender DESC
    ) = 1
), usual AS (
    SELECT user_id, first_name, last_name, gender, level
    FROM past_users
    GROUP BY user_id, first_name, last_name, gender, level
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY count(*) DESC, level DESC, last_name DESC, first_name DESC, gender DESC
    ) = 1
)
SELECT *, if(user_id IN (SELECT user_id FROM usual), 'updated', 'inserted') AS origin FROM latest
UNION ALL
SELECT *, 'kept' FROM usual ANTI JOIN latest USING (user_id)
