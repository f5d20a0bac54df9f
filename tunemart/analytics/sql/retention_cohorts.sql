-- The users of each first week who are active in each later week.
WITH weeks AS (
    SELECT *, min(week_start) OVER (PARTITION BY userid) AS cohort_week
    FROM (SELECT DISTINCT userid, date_trunc('week', active_date)::DATE AS week_start FROM active_days)
)
SELECT
    cohort_week,
    ((week_start - cohort_week) // 7)::INTEGER AS weeks_since,
    count(*) AS active_users,
    cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT userid) AS cohort_size FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
