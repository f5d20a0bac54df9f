-- Plays, listeners and sessions by day, month and year, and in total.
SELECT
    CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
    year, month, day,
    count(*) AS plays,
    count(DISTINCT userid) AS listeners,
    count(DISTINCT userid || '/' || sessionid) AS sessions,
    sum(greatest(length, 0)) AS track_seconds
FROM (
    SELECT *, year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month, day(start_time)::INTEGER AS day
    FROM plays
    WHERE ts IS NOT NULL
)
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0
