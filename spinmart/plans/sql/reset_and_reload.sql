-- The time dimension of the raw delivery's facts alone.
WITH past_songplay AS ${delivered_facts}
SELECT * FROM ${build_time}
