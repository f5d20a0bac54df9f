-- Every rule with its count and status. Each table is unpivoted to the null count of each of its columns.
WITH songplays AS (
    SELECT ts, userid, level, song_id, artist_id, sessionid
    FROM staged_plays p
    LEFT JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
),
users AS (SELECT userid, firstname, lastname, gender, level FROM staged_plays GROUP BY ALL),
songs AS (SELECT song_id, title, artist_id, year, duration FROM song_records GROUP BY ALL),
artists AS (SELECT DISTINCT COLUMNS('^artist_') FROM song_records),
counts (table_name, total, column_name, filled) AS (
    FROM (SELECT 'log_records' AS t, count(*) AS n, count(COLUMNS(*)) FROM log_records)
        UNPIVOT (filled FOR c IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'song_records' AS t, count(*) AS n, count(COLUMNS(*)) FROM song_records)
        UNPIVOT (filled FOR c IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'songplays' AS t, count(*) AS n, count(COLUMNS(*)) FROM songplays)
        UNPIVOT (filled FOR c IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'users' AS t, count(*) AS n, count(COLUMNS(*)) FROM users)
        UNPIVOT (filled FOR c IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'songs' AS t, count(*) AS n, count(COLUMNS(*)) FROM songs)
        UNPIVOT (filled FOR c IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'artists' AS t, count(*) AS n, count(COLUMNS(*)) FROM artists)
        UNPIVOT (filled FOR c IN (COLUMNS(* EXCLUDE (t, n))))
),
measured AS (
    SELECT r.*, (
        SELECT max(CASE
            WHEN r.check_type = 'count' THEN total
            WHEN r.check_type = 'null' AND r.column_name = c.column_name THEN total - filled
        END)
        FROM counts c
        WHERE c.table_name = r.table_name
    ) AS actual
    FROM check_rules r
),
judged AS (
    SELECT *, CASE
        WHEN actual IS NULL THEN 'invalid'
        WHEN actual = expected_results OR check_type = 'count' AND actual > expected_results THEN 'passed'
        ELSE 'failed'
    END AS status
    FROM measured
)
SELECT *, check_id IS NOT DISTINCT FROM (SELECT min(check_id) FROM judged WHERE status <> 'passed') AS stops_run
FROM judged
