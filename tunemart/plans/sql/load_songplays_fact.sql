-- Complete plays with every song row that matches them on whole seconds.
SELECT
    playid, start_time, userid, level, song_id AS songid, artist_id AS artistid, sessionid, location,
    useragent AS user_agent
FROM staged_facts
WHERE complete
