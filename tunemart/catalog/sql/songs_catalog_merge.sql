-- Each song's newest typed record, unless a song file brings a later and different version.
WITH versions AS (
    SELECT *, {'title': title, 'artist_id': artist_id, 'year': year, 'duration': duration} AS details
    FROM (
        SELECT 'stored' AS side, song_id, title, artist_id, year, duration, arrived_at FROM song_records
        UNION ALL
        SELECT 'files', song_id, title, artist_id, year, duration, arrived_at FROM raw_songs WHERE flaw IS NULL
    )
    WHERE song_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY side, song_id ORDER BY arrived_at DESC, title DESC, artist_id DESC, year DESC, duration DESC
    )
),
merged AS (
    SELECT
        song_id,
        CASE
            WHEN s.side IS NULL THEN 'inserted'
            WHEN f.arrived_at > s.arrived_at AND f.details IS DISTINCT FROM s.details THEN 'updated'
            ELSE 'kept'
        END AS outcome,
        if(outcome = 'kept', s.details, f.details) AS chosen
    FROM (FROM versions WHERE side = 'stored') s FULL JOIN (FROM versions WHERE side = 'files') f USING (song_id)
)
SELECT song_id, chosen.title, chosen.artist_id, chosen.year, chosen.duration, outcome FROM merged
