-- What arrived in each hour, copies included.
SELECT
    date_trunc('hour', arrived_at) AS delivery_hour,
    count(*) AS delivered_rows,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(*) FILTER (page = 'NextSong' AND (ts IS NULL OR userid IS NULL OR sessionid IS NULL)) AS unloadable_plays,
    count(*) FILTER (epoch_us(arrived_at) // 1000 - ts > 86400000) AS late_rows,
    epoch_ms(min(ts)) AS oldest_event
FROM log_records
GROUP BY ALL
