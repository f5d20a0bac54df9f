-- Each month's plays before and after the deliveries of 2019.
SELECT
    year(start_time)::INTEGER AS year,
    month(start_time)::INTEGER AS month,
    count(*) FILTER (arrived_at < TIMESTAMP '2019-01-01') AS plays_before,
    count(*) AS plays_after,
    count(DISTINCT userid) AS users_after,
    bool_or(arrived_at >= TIMESTAMP '2019-01-01') AS rewritten
FROM plays
WHERE ts IS NOT NULL
GROUP BY ALL
