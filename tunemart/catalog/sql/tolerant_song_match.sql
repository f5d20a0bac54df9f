-- Each played artist, title and length with the nearest song among those of the same cleaned names.
WITH played AS (
    SELECT artist, song, length, count(*) AS plays
    FROM plays
    WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
    GROUP BY ALL
),
forms AS (
    SELECT DISTINCT artist, song, list_transform(
        [artist, song], lambda part: trim(regexp_replace(lower(nfc_normalize(part)), '[ \t]+', ' ', 'g'), ' ')
    ) AS form
    FROM (SELECT artist, song FROM played UNION SELECT artist_name, title FROM song_records)
),
candidates AS (
    SELECT s.*, form FROM song_records s JOIN forms ON artist = artist_name AND song = title WHERE song_id IS NOT NULL
)
SELECT
    artist, song, length, plays,
    first(song_id ORDER BY abs(duration - length), song_id) AS song_id,
    coalesce(bool_or(artist_name = artist AND title = song AND duration = length), false) AS exact_match
FROM played
JOIN forms USING (artist, song)
LEFT JOIN candidates ON candidates.form = forms.form AND abs(duration - length) <= 2
GROUP BY artist, song, length, plays
