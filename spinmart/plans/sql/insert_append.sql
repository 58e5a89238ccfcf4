-- The stored users, followed by those of the staged plays.
SELECT * FROM past_users UNION ALL SELECT * FROM ${build_users}
