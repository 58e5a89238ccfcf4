-- One row per play of a known user.
SELECT user_id, first_name, last_name, gender, level FROM ${filter_and}
