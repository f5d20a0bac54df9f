-- The three tracks that most often follow each track.
WITH moves AS (
    SELECT artist, song, lead(artist) OVER in_order AS next_artist, lead(song) OVER in_order AS next_song
    FROM session_plays
    WHERE artist IS NOT NULL AND song IS NOT NULL
    WINDOW in_order AS (PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, artist, song)
)
SELECT
    artist,
    song,
    row_number() OVER (
        PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song
    )::INTEGER AS next_rank,
    next_artist,
    next_song,
    transitions,
    transitions / sum(transitions) OVER (PARTITION BY artist, song) AS probability
FROM (SELECT *, count(*) AS transitions FROM moves WHERE next_artist <> artist OR next_song <> song GROUP BY ALL)
QUALIFY next_rank <= 3
