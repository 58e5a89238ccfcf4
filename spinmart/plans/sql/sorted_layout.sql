-- A table's layout does not change its rows.
SELECT * FROM past_users
