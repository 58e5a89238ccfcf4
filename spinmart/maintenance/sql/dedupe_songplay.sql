-- One row per set of facts that differ only in their id.
SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id), count(*) AS n_copies FROM past_songplay GROUP BY ALL
