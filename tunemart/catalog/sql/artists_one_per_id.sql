-- Each artist id with its most frequent name, location and valid coordinates.
WITH homes AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM distinct_songs
    WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    GROUP BY artist_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1
),
names AS (
    SELECT artist_id, artist_name AS name FROM distinct_songs WHERE artist_name <> ''
    GROUP BY artist_id, name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
),
locations AS (
    SELECT artist_id, artist_location AS location FROM distinct_songs WHERE artist_location <> ''
    GROUP BY artist_id, location
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1
),
counts AS (
    SELECT artist_id, count(DISTINCT nullif(artist_name, '')) AS name_variants, count(DISTINCT song_id) AS songs
    FROM distinct_songs
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id
)
SELECT artist_id, name, location, latitude, longitude, name_variants, songs
FROM counts LEFT JOIN names USING (artist_id) LEFT JOIN locations USING (artist_id) LEFT JOIN homes USING (artist_id)
