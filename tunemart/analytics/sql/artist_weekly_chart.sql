-- Each week's first twenty artists, with their rank among all artists a week earlier.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist) AS place,
        plays / sum(plays) OVER (PARTITION BY week_start) AS play_share
    FROM (
        SELECT date_trunc('week', start_time)::DATE AS week_start, artist, count(*) AS plays
        FROM plays
        WHERE artist IS NOT NULL AND ts IS NOT NULL
        GROUP BY ALL
    )
)
SELECT
    this.week_start, this.place::INTEGER AS chart_rank, this.artist, this.plays, this.play_share,
    earlier.place AS previous_rank, earlier.place - this.place AS rank_gain
FROM ranked this
LEFT JOIN ranked earlier ON earlier.artist = this.artist AND earlier.week_start = this.week_start - 7
WHERE this.place <= 20
