-- One row per user and session id.
SELECT
    userid AS user_id,
    sessionid AS session_id,
    min(start_time) AS started_at,
    max(start_time) AS ended_at,
    count(*) AS records,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(*) FILTER (status >= 400) AS errors,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS distinct_artists,
    first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM records
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
