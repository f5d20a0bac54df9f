-- The stored users, and the distinct users of each month of deliveries.
SELECT userid, first_name, last_name, gender, level FROM stored_users
UNION ALL
SELECT userid, firstname, lastname, gender, level
FROM staged_plays
WHERE userid IS NOT NULL
GROUP BY date_trunc('month', arrived_at), userid, firstname, lastname, gender, level
