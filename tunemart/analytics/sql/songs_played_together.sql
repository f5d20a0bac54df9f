-- The pairs of songs that at least three sessions hold.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT userid || '/' || sessionid AS basket, song_id FROM plays_with_song)
    WHERE basket IS NOT NULL AND song_id IS NOT NULL
)
SELECT
    a.song_id AS song_a,
    b.song_id AS song_b,
    count(*) AS sessions_both,
    a.sessions AS sessions_a,
    b.sessions AS sessions_b,
    count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.sessions * b.sessions) AS lift
FROM members a JOIN members b ON a.basket = b.basket AND a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
HAVING count(*) >= 3
