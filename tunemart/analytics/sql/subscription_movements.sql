-- The changes between paying and not paying in each month, and their running balance.
WITH instants AS (
    SELECT userid, start_time, max(level) = 'paid' AS pays
    FROM records
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, start_time
    HAVING count(DISTINCT level) = 1
),
months AS (
    SELECT
        date_trunc('month', start_time)::DATE AS month_start,
        count(*) FILTER (pays AND paid_before IS NULL) AS first_seen_paying,
        count(*) FILTER (pays AND NOT paid_before) AS upgrades,
        count(*) FILTER (paid_before AND NOT pays) AS downgrades
    FROM (SELECT *, lag(pays) OVER (PARTITION BY userid ORDER BY start_time) AS paid_before FROM instants)
    WHERE pays <> coalesce(paid_before, false)
    GROUP BY ALL
)
SELECT *, sum(first_seen_paying + upgrades - downgrades) OVER (ORDER BY month_start)::BIGINT AS paying_at_end
FROM months
