-- The stored and the rejected rows of the warehouse's seven tables.
WITH staged_songs AS (SELECT * FROM raw_songs WHERE flaw IS NULL AND NOT too_long),
played AS (
    SELECT *, ts IS NOT NULL AND userid IS NOT NULL AND sessionid IS NOT NULL AS complete
    FROM raw_logs
    WHERE flaw IS NULL AND NOT too_long AND page = 'NextSong'
),
verdicts (table_name, kept) AS (
    SELECT 'staging_events', flaw IS NULL AND NOT too_long FROM raw_logs
    UNION ALL
    SELECT 'staging_songs', flaw IS NULL AND NOT too_long FROM raw_songs
    UNION ALL
    SELECT 'songplays', complete
    FROM played p
    LEFT JOIN staged_songs s
        ON complete AND s.title = p.song AND s.artist_name = p.artist AND trunc(s.duration) = trunc(p.length)
    UNION ALL
    SELECT 'users', userid IS NOT NULL FROM played GROUP BY userid, firstname, lastname, gender, level
    UNION ALL
    SELECT 'songs', song_id IS NOT NULL FROM staged_songs GROUP BY song_id, title, artist_id, year, trunc(duration)
    UNION ALL
    SELECT 'artists', artist_id IS NOT NULL
    FROM staged_songs
    GROUP BY artist_id, artist_name, artist_location, trunc(artist_latitude), trunc(artist_longitude)
    UNION ALL
    SELECT 'time', true FROM played WHERE complete GROUP BY ts // 1000
    UNION ALL
    SELECT unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists', 'time']), NULL
)
SELECT table_name, count(*) FILTER (kept) AS row_count, count(*) FILTER (NOT kept) AS rejected_rows
FROM verdicts
GROUP BY table_name
