-- The plays that match no song record, by the first key that fails.
WITH blamed AS (
    SELECT artist, song, userid, CASE
        WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'missing_field'
        WHEN NOT EXISTS (FROM song_records WHERE artist_name = artist) THEN 'unknown_artist'
        WHEN NOT EXISTS (FROM song_records WHERE artist_name = artist AND title = song) THEN 'unknown_title'
        ELSE 'other_duration'
    END AS reason
    FROM plays
    WHERE NOT EXISTS (FROM song_records WHERE artist_name = artist AND title = song AND duration = length)
)
SELECT artist, song, reason, count(*) AS plays, count(DISTINCT userid) AS listeners FROM blamed GROUP BY ALL
