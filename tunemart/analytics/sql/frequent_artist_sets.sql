-- The pairs and triples of artists that at least twenty sessions hold.
WITH baskets AS (
    SELECT * FROM (SELECT DISTINCT userid || '/' || sessionid AS basket, artist FROM plays)
    WHERE basket IS NOT NULL AND artist IS NOT NULL
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY artist) / (SELECT count(DISTINCT basket) FROM baskets) AS own FROM baskets
),
pairs AS (
    SELECT a.basket, a.artist AS artist_a, b.artist AS artist_b, a.own * b.own AS by_chance
    FROM members a JOIN members b ON a.basket = b.basket AND a.artist < b.artist
),
together AS (
    SELECT artist_a, artist_b, NULL AS artist_c, by_chance FROM pairs
    UNION ALL
    SELECT artist_a, artist_b, c.artist, by_chance * c.own
    FROM pairs JOIN members c ON c.basket = pairs.basket AND artist_b < c.artist
)
SELECT
    artist_a, artist_b, artist_c,
    count(*) AS sessions,
    count(*) / (SELECT count(DISTINCT basket) FROM baskets) AS support,
    count(*) / (SELECT count(DISTINCT basket) FROM baskets) / any_value(by_chance) AS lift
FROM together
GROUP BY artist_a, artist_b, artist_c
HAVING count(*) >= 20
