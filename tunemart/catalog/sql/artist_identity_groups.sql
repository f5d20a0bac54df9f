-- Each artist id with all the ids that chains of shared names lead to.
WITH RECURSIVE credited AS (
    SELECT DISTINCT artist_id, nullif(trim(regexp_replace(lower(artist_name), ' +', ' ', 'g'), ' '), '') AS name
    FROM song_records
    WHERE artist_id IS NOT NULL
),
reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM credited
    UNION
    SELECT reach.artist_id, b.artist_id
    FROM reach JOIN credited a ON a.artist_id = reach.reached JOIN credited b ON b.name = a.name
)
SELECT artist_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY artist_id
