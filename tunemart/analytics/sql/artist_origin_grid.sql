-- Plays by the ten-degree cell of the first valid coordinates among their matches.
WITH placed AS (
    SELECT * FROM song_records
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY artist_latitude, artist_longitude) = 1
)
SELECT
    (floor(artist_latitude / 10) * 10)::INTEGER AS cell_latitude,
    (floor(artist_longitude / 10) * 10)::INTEGER AS cell_longitude,
    count(*) AS plays,
    count(DISTINCT artist) AS artists,
    count(DISTINCT userid) AS listeners
FROM plays LEFT JOIN placed ON title = song AND artist_name = artist AND duration = length
GROUP BY ALL
