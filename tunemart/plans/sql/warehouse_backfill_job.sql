-- The fact rows that each month folder of logs gives, by the date of their play.
WITH played AS (
    SELECT *, try_strptime(regexp_extract(file_path, '^log_data/(\d{4}/\d\d)/', 1), '%Y/%m')::DATE AS execution_date
    FROM raw_logs
    WHERE flaw IS NULL AND NOT too_long AND page = 'NextSong'
        AND ts IS NOT NULL AND userid IS NOT NULL AND sessionid IS NOT NULL
)
SELECT
    execution_date,
    epoch_ms(ts)::DATE AS play_date,
    count(*) AS fact_rows,
    count(song_id) AS matched_rows,
    count(DISTINCT userid) AS listeners
FROM played p
LEFT JOIN (FROM raw_songs WHERE flaw IS NULL AND NOT too_long) s
    ON s.title = p.song AND s.artist_name = p.artist AND trunc(s.duration) = trunc(p.length)
WHERE execution_date IS NOT NULL
GROUP BY ALL
