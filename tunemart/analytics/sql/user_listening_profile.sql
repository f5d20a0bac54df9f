-- What each user plays, and their most played artist.
WITH favourites AS (
    SELECT userid, artist AS top_artist
    FROM plays
    WHERE artist IS NOT NULL
    GROUP BY userid, artist
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, artist) = 1
)
SELECT
    userid AS user_id,
    count(*) AS plays,
    count(DISTINCT (artist, song)) FILTER (artist IS NOT NULL AND song IS NOT NULL) AS distinct_songs,
    count(DISTINCT artist) AS distinct_artists,
    count(DISTINCT start_time::DATE) AS active_days,
    max(start_time) AS last_play,
    sum(greatest(length, 0)) AS track_seconds,
    any_value(top_artist) AS top_artist,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM plays LEFT JOIN favourites USING (userid)
WHERE userid IS NOT NULL
GROUP BY userid
