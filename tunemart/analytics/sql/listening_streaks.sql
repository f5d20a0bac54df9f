-- Each user's runs of consecutive active dates.
WITH runs AS (
    SELECT userid, min(active_date) AS first_date, max(active_date) AS last_date, count(*) AS days
    FROM (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY active_date)::INTEGER AS place FROM active_days)
    GROUP BY userid, active_date - place
)
SELECT
    userid AS user_id,
    count(*) AS streaks,
    max(days)::INTEGER AS longest_days,
    first(first_date ORDER BY days DESC, first_date) AS longest_start,
    max(pause)::INTEGER AS longest_pause_days
FROM (SELECT *, first_date - lag(last_date) OVER (PARTITION BY userid ORDER BY first_date) - 1 AS pause FROM runs)
GROUP BY userid
