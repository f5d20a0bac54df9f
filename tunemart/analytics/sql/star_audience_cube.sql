-- Matched plays by every combination of the user's gender, the play's level and the song's decade.
SELECT
    grouping(users.gender, level, decade)::INTEGER AS totalled,
    users.gender, level, decade,
    count(*) AS plays,
    count(DISTINCT userid) AS listeners
FROM plays_with_song
JOIN (SELECT userid, max(gender) AS gender FROM plays GROUP BY userid) users USING (userid)
JOIN (SELECT song_id, max(year) FILTER (year > 0) // 10 * 10 AS decade FROM song_records GROUP BY song_id)
    USING (song_id)
GROUP BY CUBE (users.gender, level, decade)
HAVING count(*) > 0
