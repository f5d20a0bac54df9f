-- Each unknown title with the closest title of its artist. DuckDB's edit distance counts bytes, so the
-- characters of each pair are first spelt with one byte each.
WITH pairs AS (
    SELECT *, list_distinct(string_split(song || title, '')) AS alphabet
    FROM (
        SELECT artist, song, count(*) AS plays
        FROM plays
        WHERE NOT EXISTS (FROM song_records WHERE artist_name = artist AND title = song)
        GROUP BY ALL
    )
    JOIN song_records ON artist_name = artist AND song_id IS NOT NULL AND abs(length(title) - length(song)) <= 2
),
measured AS (
    SELECT
        *,
        array_to_string(alphabet, '') AS wide,
        array_to_string(list_transform(alphabet, lambda letter, place: chr(place::INTEGER)), '') AS narrow,
        levenshtein(translate(song, wide, narrow), translate(title, wide, narrow))::INTEGER AS distance
    FROM pairs
)
SELECT artist, song, song_id, title, distance, plays
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1
