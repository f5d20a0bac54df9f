-- The distinct details of the known users who played.
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM staged_plays
WHERE userid IS NOT NULL
