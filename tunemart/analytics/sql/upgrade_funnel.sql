-- The users who reach each step, every step strictly after the one before.
WITH one AS (
    SELECT userid AS id, min(ts) AS listened
    FROM plays
    WHERE level = 'free' AND userid IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid
),
two AS (
    SELECT *, (SELECT min(ts) FROM records WHERE userid = id AND page = 'Upgrade' AND ts > listened) AS viewed FROM one
),
three AS (
    SELECT *, (SELECT min(ts) FROM records WHERE userid = id AND page = 'Submit Upgrade' AND ts > viewed) AS bought
    FROM two
),
four AS (SELECT *, (SELECT min(ts) FROM plays WHERE userid = id AND level = 'paid' AND ts > bought) AS paid FROM three)
SELECT
    date_trunc('month', epoch_ms(listened))::DATE AS cohort_month,
    count(*) AS free_listeners,
    count(viewed) AS viewed_offer,
    count(bought) AS subscribed,
    count(paid) AS played_paid,
    avg((bought - listened) / 3600000) AS mean_hours_to_subscribe
FROM four
GROUP BY cohort_month
