-- The plays that have a next play, and those that it follows within half their length.
SELECT
    artist,
    song,
    count(*) AS judged_plays,
    count(*) FILTER (next_ts - ts < length * 500) AS skipped_plays,
    skipped_plays / judged_plays AS skip_rate
FROM (
    SELECT *, lead(ts) OVER (
        PARTITION BY userid, sessionid
        ORDER BY ts, iteminsession NULLS FIRST, artist NULLS FIRST, song NULLS FIRST, length NULLS FIRST
    ) AS next_ts
    FROM session_plays
)
WHERE artist IS NOT NULL AND song IS NOT NULL AND length > 0 AND next_ts IS NOT NULL
GROUP BY artist, song
