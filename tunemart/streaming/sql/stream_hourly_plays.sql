-- The plays that arrived within 24 hours, by hour and level.
SELECT
    date_trunc('hour', start_time) AS hour_start,
    level,
    count(*) AS plays,
    count(*) - count(userid) AS anonymous_plays,
    sum(greatest(length, 0)) AS track_seconds
FROM plays
WHERE arrived_at <= start_time + INTERVAL 24 HOURS
GROUP BY hour_start, level
