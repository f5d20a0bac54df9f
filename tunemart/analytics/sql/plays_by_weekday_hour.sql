-- The plays of each of the week's 168 hours.
SELECT
    (slot // 24 + 1)::INTEGER AS weekday,
    (slot % 24)::INTEGER AS hour,
    count(ts) AS plays,
    count(*) FILTER (level = 'free') AS free_plays,
    count(*) FILTER (level = 'paid') AS paid_plays,
    count(DISTINCT userid) AS listeners,
    count(*) FILTER (level = 'paid') / nullif(count(ts), 0) AS paid_share
FROM range(168) slots (slot)
LEFT JOIN plays ON dayofweek(start_time) * 24 + hour(start_time) = slot
GROUP BY slot
