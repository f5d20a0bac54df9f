-- The song files that staging takes.
SELECT
    num_songs, artist_id, artist_name,
    TRY_CAST(trunc(artist_latitude) AS DECIMAL(18, 0)) AS artist_latitude,
    TRY_CAST(trunc(artist_longitude) AS DECIMAL(18, 0)) AS artist_longitude,
    artist_location, song_id, title,
    TRY_CAST(trunc(duration) AS DECIMAL(18, 0)) AS duration,
    year
FROM raw_songs
WHERE flaw IS NULL AND NOT too_long AND starts_with(file_path, 'song_data/')
