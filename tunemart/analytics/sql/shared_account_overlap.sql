-- Every session compared with every session of its user, itself included.
WITH spans AS (
    SELECT userid, sessionid, min(ts) AS opened, max(ts) AS closed
    FROM log_records
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT a.userid, a.opened, count(*) AS touching, count(*) FILTER (b.opened <= a.opened) AS open_at_start
    FROM spans a JOIN spans b ON a.userid = b.userid AND a.opened <= b.closed AND b.opened <= a.closed
    GROUP BY a.userid, a.sessionid, a.opened
)
SELECT
    userid AS user_id,
    count(*) AS sessions,
    count(*) FILTER (touching > 1) AS overlapping_sessions,
    max(open_at_start) AS peak_sessions,
    epoch_ms(first(opened ORDER BY open_at_start DESC, opened)) AS peak_at
FROM compared
GROUP BY userid
HAVING overlapping_sessions > 0
