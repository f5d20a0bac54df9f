-- The distinct songs that have an id, in whole seconds.
SELECT DISTINCT
    song_id AS songid, title, artist_id AS artistid, year, TRY_CAST(trunc(duration) AS DECIMAL(18, 0)) AS duration
FROM song_records
WHERE song_id IS NOT NULL
