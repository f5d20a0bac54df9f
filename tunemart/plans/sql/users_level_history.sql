-- Each user's runs of one level.
WITH instants AS (
    SELECT userid, start_time, max(level) AS level, count(*) FILTER (page = 'NextSong') AS plays
    FROM records
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, start_time
),
changes AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY start_time) AS changed FROM instants
),
runs AS (
    SELECT userid, version, level, min(start_time) AS valid_from, sum(plays)::BIGINT AS plays
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY userid ORDER BY start_time) AS version FROM changes)
    GROUP BY ALL
)
SELECT
    userid AS user_id,
    version::INTEGER AS version,
    level,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current,
    plays
FROM runs
WINDOW in_order AS (PARTITION BY userid ORDER BY version)
