-- The nulls, distinct values, most frequent value and width of every record field. Adding 0 makes -0.0 plain zero.
WITH cells AS (
    SELECT 'log_records' AS table_name, *
    FROM (
        SELECT COLUMNS(* EXCLUDE (arrived_at))::VARCHAR
        FROM (SELECT * REPLACE (length + 0 AS length, registration + 0 AS registration) FROM log_records)
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_records', *
    FROM (
        SELECT COLUMNS(* EXCLUDE (arrived_at))::VARCHAR
        FROM (
            SELECT * REPLACE (
                artist_latitude + 0 AS artist_latitude,
                artist_longitude + 0 AS artist_longitude,
                duration + 0 AS duration
            )
            FROM song_records
        )
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT table_name, column_name, cell, count(*) AS copies, CASE
        WHEN column_name <> 'userid' AND column_name NOT IN (SELECT lower(json_key) FROM numeric_keys) THEN strlen(cell)
    END AS width
    FROM cells
    GROUP BY table_name, column_name, cell
)
SELECT
    table_name,
    column_name,
    sum(copies)::BIGINT AS row_count,
    sum(if(cell IS NULL, copies, 0))::BIGINT AS null_rows,
    count(cell) AS distinct_values,
    max(if(cell IS NULL, 0, copies)) AS top_value_rows,
    max(width)::INTEGER AS widest_bytes,
    sum(if(width > 256, copies, 0))::BIGINT AS too_wide_rows
FROM counted
GROUP BY table_name, column_name
