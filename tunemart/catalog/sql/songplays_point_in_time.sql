-- Each play with the newest record of its song that had arrived when it started.
WITH versions AS (
    SELECT * FROM song_records
    QUALIFY row_number() OVER (
        PARTITION BY song_id, arrived_at ORDER BY title DESC, artist_id DESC, year DESC, duration DESC
    ) = 1
)
SELECT
    start_time, userid AS user_id, sessionid AS session_id, p.song_id, title, artist_id, year AS release_year, duration,
    CASE WHEN p.song_id IS NULL THEN 'unmatched' WHEN v.song_id IS NULL THEN 'not_yet_known' ELSE 'known' END AS status
FROM (FROM plays_with_song WHERE ts IS NOT NULL) AS p
ASOF LEFT JOIN versions AS v ON p.song_id = v.song_id AND p.start_time >= v.arrived_at
