-- The first five tracks of each 24-hour window; a play lies in four windows.
WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 6 HOURS, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, artist, song
    FROM plays
    WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song)::INTEGER AS chart_rank,
    artist,
    song,
    count(*) AS plays
FROM windowed
GROUP BY window_start, artist, song
QUALIFY chart_rank <= 5
