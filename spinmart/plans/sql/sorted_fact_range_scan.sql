-- The facts of September 2020.
SELECT * FROM past_songplay WHERE start_time >= TIMESTAMP '2020-09-01' AND start_time < TIMESTAMP '2020-10-01'
