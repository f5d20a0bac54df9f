-- The ten most played songs of each month, named as in their newest record.
WITH counts AS (
    SELECT
        year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month, song_id,
        count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM plays_with_song
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
newest AS (
    SELECT song_id, title, artist_name
    FROM song_records
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY arrived_at DESC, title DESC, artist_name DESC) = 1
)
SELECT
    year, month, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song_id)::INTEGER AS chart_rank,
    song_id, title, artist_name, plays, listeners
FROM counts JOIN newest USING (song_id)
QUALIFY chart_rank <= 10
