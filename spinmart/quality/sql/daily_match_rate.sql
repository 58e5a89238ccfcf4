-- Each day's plays by their number of catalogue matches.
WITH plays AS (
    SELECT ts::DATE AS play_day,
           (SELECT count(*) FROM staging_songs WHERE artist_name = play.artist_name AND title = play.song) AS matches
    FROM ${filter_equals} AS play
)
SELECT play_day, count(*) AS n_plays, count(*) FILTER (matches = 0) AS n_unmatched,
       count(*) FILTER (matches = 1) AS n_single, count(*) FILTER (matches > 1) AS n_multiple,
       sum(matches)::BIGINT AS n_pairs, (n_single + n_multiple) / n_plays AS match_rate
FROM plays
GROUP BY play_day
