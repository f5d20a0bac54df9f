-- The tracks with at least 0.1% of the delivered plays.
SELECT artist, song, count(*) AS estimated_plays, sum(count(*)) OVER ()::BIGINT AS total_plays
FROM staged_plays
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
QUALIFY estimated_plays * 1000 >= total_plays
