-- The distinct users of each active date, and of the 7 and 28 days that end with it.
SELECT
    activity_date,
    count(DISTINCT userid) FILTER (active_date = activity_date) AS daily_users,
    count(DISTINCT userid) FILTER (active_date > activity_date - 7) AS users_7d,
    count(DISTINCT userid) AS users_28d,
    count(DISTINCT userid) FILTER (first_date = activity_date) AS new_users,
    daily_users / users_28d AS stickiness
FROM (SELECT DISTINCT active_date AS activity_date FROM active_days)
JOIN (SELECT *, min(active_date) OVER (PARTITION BY userid) AS first_date FROM active_days)
    ON active_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
