-- The readable and the unreadable lines of each log file.
SELECT
    file_path,
    count(*) - count(flaw) AS stored_rows,
    count(flaw) AS rejected_rows,
    count(*) FILTER (flaw IS NULL AND page = 'NextSong') AS plays,
    max(ts) FILTER (flaw IS NULL) AS last_event_ms
FROM raw_logs
GROUP BY file_path
