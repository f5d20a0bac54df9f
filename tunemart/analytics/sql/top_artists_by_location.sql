-- The first three artists of each location, with their local share over their overall share.
SELECT
    location,
    row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist)::INTEGER AS local_rank,
    artist,
    plays,
    listeners,
    plays / sum(plays) OVER (PARTITION BY location)
        / (sum(plays) OVER (PARTITION BY artist) / sum(plays) OVER ()) AS lift
FROM (
    SELECT location, artist, count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM plays
    WHERE location IS NOT NULL AND artist IS NOT NULL
    GROUP BY ALL
)
QUALIFY local_rank <= 3
