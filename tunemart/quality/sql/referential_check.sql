-- The keys of a fresh fact that the dimensions of 2018-10-01 lack.
WITH fact AS (
    SELECT start_time, userid, song_id, artist_id
    FROM plays p LEFT JOIN distinct_songs s ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
),
known_songs AS (SELECT * FROM song_records WHERE arrived_at < TIMESTAMP '2018-10-01'),
orphans (dimension, missing_key, start_time) AS (
    SELECT 'users', userid::VARCHAR, start_time FROM fact ANTI JOIN stored_users USING (userid)
    UNION ALL
    SELECT 'songs', song_id, start_time FROM fact ANTI JOIN known_songs USING (song_id)
    UNION ALL
    SELECT 'artists', artist_id, start_time FROM fact ANTI JOIN known_songs USING (artist_id)
)
SELECT dimension, missing_key, count(*) AS fact_rows, min(start_time) AS first_play
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
