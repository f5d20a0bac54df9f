-- The whole-second join keys of two or more song rows, and the plays that they multiply.
WITH shared AS (
    SELECT
        title,
        artist_name,
        trunc(duration)::BIGINT AS whole_seconds,
        count(*) AS song_rows,
        list_sort(list_distinct(list(song_id))) AS song_ids
    FROM song_records
    WHERE title IS NOT NULL AND artist_name IS NOT NULL AND abs(duration) < 1e18
    GROUP BY title, artist_name, whole_seconds
    HAVING count(*) > 1
),
played AS (
    SELECT *, (
        SELECT count(*) FROM staged_plays WHERE song = title AND artist = artist_name AND trunc(length) = whole_seconds
    ) AS plays
    FROM shared
)
SELECT *, plays * (song_rows - 1) AS surplus_fact_rows FROM played
