-- One songs row and one artists row per distinct song record. A folder name cannot be empty, hence the nullif.
SELECT 'songs' AS table_name, song_id, title, nullif(artist_id, '') AS artist_id, year, duration FROM lake_songs
UNION ALL BY NAME
SELECT
    'artists' AS table_name,
    artist_id,
    artist_name AS name,
    artist_location AS location,
    artist_latitude AS latitude,
    artist_longitude AS longitude
FROM lake_songs
