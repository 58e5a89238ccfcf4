-- One row per catalogue record with both ids.
SELECT * EXCLUDE (missing_column) FROM ${check_not_null} WHERE missing_column IS NULL
