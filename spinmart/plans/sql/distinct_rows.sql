-- The distinct artist descriptions.
SELECT DISTINCT * FROM ${project_rename}
