-- The rows of each star table, and those that are null in each of its NOT NULL columns.
WITH counts (table_name, column_name, row_count, filled) AS (
    SELECT 'songplays', 'playid', count(*), count(playid) FROM staged_facts
    UNION ALL
    SELECT 'songplays', 'start_time', count(*), count(start_time) FROM staged_facts
    UNION ALL
    SELECT 'songplays', 'userid', count(*), count(userid) FROM staged_facts
    UNION ALL
    SELECT 'time', 'start_time', count(*), count(start_time) FROM (SELECT DISTINCT start_time FROM staged_plays)
    UNION ALL
    SELECT 'users', 'userid', count(*), count(userid)
    FROM (SELECT userid FROM staged_plays GROUP BY userid, firstname, lastname, gender, level)
    UNION ALL
    SELECT 'songs', 'songid', count(*), count(song_id)
    FROM (SELECT song_id FROM song_records GROUP BY song_id, title, artist_id, year, trunc(duration))
    UNION ALL
    SELECT 'artists', 'artistid', count(*), count(artist_id)
    FROM (
        SELECT artist_id FROM song_records
        GROUP BY artist_id, artist_name, artist_location, trunc(artist_latitude), trunc(artist_longitude)
    )
)
SELECT table_name, column_name, row_count, row_count - filled AS null_rows, row_count = filled AS passed
FROM counts
