-- The distinct artists that have an id, in whole degrees.
SELECT DISTINCT
    artist_id AS artistid,
    artist_name AS name,
    artist_location AS location,
    TRY_CAST(trunc(artist_latitude) AS DECIMAL(18, 0)) AS latitude,
    TRY_CAST(trunc(artist_longitude) AS DECIMAL(18, 0)) AS longitude
FROM song_records
WHERE artist_id IS NOT NULL
