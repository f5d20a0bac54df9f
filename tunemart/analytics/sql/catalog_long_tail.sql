-- Every song id in order of plays, with the share of all plays up to it.
SELECT
    song_id,
    plays,
    row_number() OVER by_plays AS popularity_rank,
    sum(plays) OVER by_plays / nullif(sum(plays) OVER (), 0) AS cumulative_share
FROM (
    SELECT song_id, count(page) AS plays
    FROM (SELECT DISTINCT song_id FROM song_records WHERE song_id IS NOT NULL) LEFT JOIN plays_with_song USING (song_id)
    GROUP BY song_id
)
WINDOW by_plays AS (ORDER BY plays DESC, song_id)
