-- The key values that two or more rows of songplays, users or songs hold.
WITH held (table_name, key_value) AS (
    SELECT 'songplays', playid FROM staged_facts WHERE complete
    UNION ALL
    SELECT 'users', userid::VARCHAR FROM staged_plays GROUP BY userid, firstname, lastname, gender, level
    UNION ALL
    SELECT 'songs', song_id FROM song_records GROUP BY song_id, title, artist_id, year, trunc(duration)
)
SELECT table_name, key_value, count(*) AS row_count
FROM held
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
