-- The last delivered play of each hash key, with its song.
SELECT playid, start_time, userid AS user_id, sessionid AS session_id, level, (
    SELECT min(song_id) FROM song_records s
    WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
) AS song_id
FROM staged_plays p
WHERE complete
QUALIFY 1 = row_number() OVER (
    PARTITION BY playid ORDER BY arrived_at DESC, ts DESC, userid DESC, level DESC, song DESC, artist DESC, length DESC
)
