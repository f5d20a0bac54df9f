-- Each distinct play that has a time, with its song.
SELECT
    start_time, userid AS user_id, level, song_id, sessionid AS session_id, location, useragent AS user_agent,
    year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month
FROM plays_with_song
WHERE ts IS NOT NULL
