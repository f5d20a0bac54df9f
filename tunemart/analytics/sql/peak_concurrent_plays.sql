-- The most plays running at any start instant of each hour.
WITH spans AS (
    SELECT ts, ts + floor(length)::BIGINT * 1000 AS until FROM plays WHERE ts IS NOT NULL AND length BETWEEN 1 AND 86400
),
starts AS (
    SELECT ts, sum(step) OVER (ORDER BY ts)::BIGINT AS running
    FROM (SELECT ts, 1 AS step FROM spans UNION ALL SELECT until, -1 FROM spans)
    QUALIFY step = 1
)
SELECT
    date_trunc('hour', epoch_ms(ts)) AS hour_start,
    count(*) AS plays_started,
    max(running) AS peak_plays,
    epoch_ms(first(ts ORDER BY running DESC, ts)) AS peak_at
FROM starts
GROUP BY hour_start
