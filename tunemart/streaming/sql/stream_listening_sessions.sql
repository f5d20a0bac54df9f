-- Each user's plays, cut wherever more than 30 minutes pass.
WITH pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
    FROM plays
    WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT
    userid AS user_id,
    min(start_time) AS started_at,
    max(start_time) AS ended_at,
    count(*) AS plays,
    sum(greatest(length, 0)) AS track_seconds
FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM pauses)
GROUP BY userid, spell
