-- The staged records of one month's folder, by file and event date.
SELECT file_path, epoch_ms(ts)::DATE AS event_date, count(*) AS records, count(*) FILTER (page = 'NextSong') AS plays
FROM raw_logs
WHERE flaw IS NULL AND NOT too_long AND starts_with(file_path, 'log_data/2018/11/')
GROUP BY file_path, event_date
