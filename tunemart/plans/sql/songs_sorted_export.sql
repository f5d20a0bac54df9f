-- The distinct song records, numbered in one order.
SELECT
    row_number() OVER (
        ORDER BY year NULLS FIRST, artist_id NULLS FIRST, song_id NULLS FIRST, title NULLS FIRST, duration NULLS FIRST
    ) AS row_position,
    song_id, title, artist_id, year, duration
FROM distinct_songs
