-- Each song's runs of equal details, in the order of delivery.
WITH deliveries AS (
    SELECT *, count(*) OVER (PARTITION BY song_id, arrived_at) AS copies
    FROM song_records
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, arrived_at
        ORDER BY title DESC NULLS LAST, artist_id DESC NULLS LAST, year DESC NULLS LAST, duration DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *, details IS DISTINCT FROM lag(details) OVER (PARTITION BY song_id ORDER BY arrived_at) AS changed
    FROM (SELECT *, struct_pack(title, artist_id, year, duration) AS details FROM deliveries)
),
runs AS (
    SELECT song_id, version, title, artist_id, year, duration, min(arrived_at) AS valid_from, sum(copies) AS copies
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY song_id ORDER BY arrived_at) AS version FROM changes)
    GROUP BY ALL
)
SELECT
    song_id,
    version::INTEGER AS version,
    title,
    artist_id,
    year,
    duration,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current,
    copies::BIGINT AS records
FROM runs
WINDOW in_order AS (PARTITION BY song_id ORDER BY version)
