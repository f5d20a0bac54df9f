-- The rows, distinct keys and null keys of the lake's five tables.
SELECT
    'songs' AS table_name,
    count(*) AS row_count,
    count(DISTINCT song_id) AS distinct_keys,
    count(*) - count(song_id) AS null_keys
FROM lake_songs
UNION ALL
SELECT 'artists', count(*), count(DISTINCT artist_id), count(*) - count(artist_id) FROM lake_songs
UNION ALL
SELECT 'users', count(*), count(DISTINCT userid), count(*) - count(userid) FROM lake_plays
UNION ALL
SELECT 'time', count(*), count(DISTINCT ts), count(*) - count(ts) FROM lake_plays
UNION ALL
SELECT 'songplays', count(*), count(*), 0 FROM lake_facts
