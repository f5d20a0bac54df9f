-- Each day's plays, fact rows and matched rows, in the lake and in the warehouse.
WITH counted (kind, start_time, found) AS (
    SELECT 'lake play', start_time, NULL FROM plays
    UNION ALL
    SELECT 'lake row', start_time, s.title IS NOT NULL
    FROM plays p LEFT JOIN distinct_songs s ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
    UNION ALL
    SELECT 'warehouse play', start_time, NULL FROM staged_plays WHERE complete
    UNION ALL
    SELECT 'warehouse row', start_time, found FROM staged_facts WHERE complete
)
SELECT
    start_time::DATE AS play_date,
    count(*) FILTER (kind = 'lake play') AS lake_plays,
    count(*) FILTER (kind = 'lake row') AS lake_rows,
    count(*) FILTER (kind = 'lake row' AND found) AS lake_matched,
    count(*) FILTER (kind = 'warehouse play') AS warehouse_plays,
    count(*) FILTER (kind = 'warehouse row') AS warehouse_rows,
    count(*) FILTER (kind = 'warehouse row' AND found) AS warehouse_matched,
    warehouse_rows - lake_rows AS row_difference
FROM counted
GROUP BY play_date
