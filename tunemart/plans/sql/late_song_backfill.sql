-- The plays whose first matching song record arrived after them, by song.
WITH first_records AS (
    SELECT * FROM song_records
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY arrived_at, song_id) = 1
)
SELECT
    song_id,
    count(*) AS repaired_plays,
    count(DISTINCT userid) AS listeners,
    max(epoch_us(s.arrived_at) - epoch_us(p.arrived_at)) // 1000000 AS longest_wait_seconds
FROM plays p
JOIN first_records s ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
WHERE s.arrived_at > p.arrived_at
GROUP BY song_id
