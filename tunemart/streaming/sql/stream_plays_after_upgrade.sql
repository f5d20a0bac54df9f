-- Each upgrade with its user's plays of the following hour.
SELECT
    u.userid AS user_id,
    epoch_ms(u.ts) AS upgraded_at,
    count(p.ts) AS plays,
    count(DISTINCT p.artist) AS distinct_artists,
    min(p.start_time) AS first_play_at
FROM (SELECT DISTINCT userid, ts FROM records WHERE page = 'Submit Upgrade' AND userid IS NOT NULL AND ts IS NOT NULL) u
LEFT JOIN plays p ON p.userid = u.userid AND p.ts > u.ts AND p.ts <= u.ts + 3600000
GROUP BY u.userid, u.ts
