-- The delays of each event date, with percentiles by nearest rank.
WITH delays AS (
    SELECT start_time::DATE AS event_date, epoch_us(arrived_at) // 1000 - ts AS delay FROM records WHERE ts IS NOT NULL
)
SELECT
    event_date,
    count(*) AS records,
    count(*) FILTER (delay < 0) AS early_records,
    count(*) FILTER (delay > 86400000) AS late_records,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_ms,
    max(delay) AS max_delay_ms
FROM delays
GROUP BY event_date
