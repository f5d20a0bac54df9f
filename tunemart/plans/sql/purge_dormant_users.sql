-- Three tables before and after the users without an event since November 2018 are erased.
WITH stored AS (
    SELECT 'staging_events' AS table_name, userid, sessionid, location, useragent FROM log_records
    UNION ALL SELECT 'songplays', userid, sessionid, location, useragent FROM log_records WHERE page = 'NextSong'
    UNION ALL SELECT 'users', userid, NULL, NULL, NULL FROM stored_users
),
judged AS (
    SELECT *, userid IS NULL OR userid IN (
        SELECT userid FROM log_records WHERE userid IS NOT NULL AND ts >= epoch_ms(TIMESTAMP '2018-11-01')
    ) AS spared
    FROM stored
)
SELECT
    table_name,
    count(spared) AS rows_before,
    count(spared) FILTER (spared OR table_name = 'songplays') AS rows_after,
    count(DISTINCT userid) AS users_before,
    count(DISTINCT userid) FILTER (spared) AS users_after,
    count(coalesce(userid::VARCHAR, sessionid::VARCHAR, location, useragent)) FILTER (spared) AS traceable_rows_after
FROM (VALUES ('staging_events'), ('songplays'), ('users')) AS listed(table_name) LEFT JOIN judged USING (table_name)
GROUP BY table_name
