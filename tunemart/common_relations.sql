-- Relations that the statements in the packages' sql folders share.
WITH RECURSIVE

-- Each distinct activity record, with the arrival of its first copy.
records AS (
    SELECT *, epoch_ms(ts) AS start_time
    FROM (SELECT * EXCLUDE (arrived_at), min(arrived_at) AS arrived_at FROM log_records GROUP BY ALL)
),
plays AS (SELECT * FROM records WHERE page = 'NextSong'),
distinct_songs AS (SELECT DISTINCT * EXCLUDE (arrived_at) FROM song_records),
plays_with_song AS (
    SELECT p.*, (
        SELECT min(s.song_id) FROM song_records s
        WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
    ) AS song_id
    FROM plays p
),
active_days AS (
    SELECT DISTINCT userid, start_time::DATE AS active_date FROM plays WHERE userid IS NOT NULL AND ts IS NOT NULL
),
session_plays AS (SELECT * FROM plays WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL),

-- Plays as the warehouse sees them: with repeats, in whole seconds, and joined to every matching song row.
staged_plays AS (
    SELECT
        *,
        epoch_ms(ts // 1000 * 1000) AS start_time,
        md5(sessionid::VARCHAR || strftime(epoch_ms(ts // 1000 * 1000), '%Y-%m-%d %H:%M:%S')) AS playid,
        ts IS NOT NULL AND userid IS NOT NULL AND sessionid IS NOT NULL AS complete
    FROM log_records
    WHERE page = 'NextSong'
),
staged_facts AS (
    SELECT p.*, s.song_id, s.artist_id, s.title IS NOT NULL AS found
    FROM staged_plays p
    LEFT JOIN song_records s ON s.title = p.song AND s.artist_name = p.artist AND trunc(s.duration) = trunc(p.length)
),

-- The raw texts that are not blank. doc is null unless the text is one JSON object.
raw_texts AS (
    SELECT *, CASE WHEN json_valid(raw_text) AND regexp_matches(raw_text, '^\s*\{') THEN raw_text::JSON END AS doc
    FROM (
        SELECT 'log' AS source, file_path, line_no, line AS raw_text, arrived_at FROM log_lines
        UNION ALL
        SELECT 'song', file_path, 1, body, arrived_at FROM song_files
    )
    WHERE NOT regexp_full_match(raw_text, '[ \t]*')
),
numeric_keys (source, json_key, bits) AS (
    VALUES
        ('log', 'itemInSession', 32), ('log', 'status', 32), ('log', 'sessionId', 64), ('log', 'ts', 64),
        ('log', 'length', NULL), ('log', 'registration', NULL),
        ('song', 'num_songs', 32), ('song', 'year', 32),
        ('song', 'artist_latitude', NULL), ('song', 'artist_longitude', NULL), ('song', 'duration', NULL)
),
mistyped_texts AS (
    SELECT DISTINCT source, file_path, line_no, 'wrong_type' AS flaw
    FROM raw_texts JOIN numeric_keys USING (source)
    WHERE CASE
        WHEN json_type(doc, json_key) = 'NULL' THEN false
        WHEN json_type(doc, json_key) = 'DOUBLE' THEN bits IS NOT NULL
        WHEN json_type(doc, json_key) IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> json_key AS HUGEINT)
                NOT BETWEEN -(1::HUGEINT << bits - 1) AND (1::HUGEINT << bits - 1) - 1
        ELSE json_type(doc, json_key) IS NOT NULL
    END
),
judged_texts AS (
    SELECT raw_texts.*, CASE WHEN doc IS NULL THEN 'not_object' ELSE flaw END AS flaw
    FROM raw_texts LEFT JOIN mistyped_texts USING (source, file_path, line_no)
),

-- The fields of each text. A text is readable if it has no flaw.
raw_logs AS (
    SELECT
        * EXCLUDE (doc),
        doc ->> 'artist' AS artist,
        doc ->> 'auth' AS auth,
        doc ->> 'firstName' AS firstname,
        doc ->> 'gender' AS gender,
        TRY_CAST(doc ->> 'itemInSession' AS INTEGER) AS iteminsession,
        doc ->> 'lastName' AS lastname,
        TRY_CAST(doc ->> 'length' AS DOUBLE) AS length,
        doc ->> 'level' AS level,
        doc ->> 'location' AS location,
        doc ->> 'method' AS method,
        doc ->> 'page' AS page,
        TRY_CAST(doc ->> 'registration' AS DOUBLE) AS registration,
        TRY_CAST(doc ->> 'sessionId' AS BIGINT) AS sessionid,
        doc ->> 'song' AS song,
        TRY_CAST(doc ->> 'status' AS INTEGER) AS status,
        TRY_CAST(doc ->> 'ts' AS BIGINT) AS ts,
        doc ->> 'userAgent' AS useragent,
        TRY_CAST(regexp_extract(doc ->> 'userId', '^[0-9]{1,18}$') AS BIGINT) AS userid,
        regexp_full_match(file_path, 'log_data/[^/]*/[^/]*/[^/]*\.json') AS regular,
        greatest(
            0, strlen(artist), strlen(auth), strlen(firstname), strlen(gender), strlen(lastname), strlen(level),
            strlen(location), strlen(method), strlen(page), strlen(song), strlen(useragent)
        ) > 256 AS too_long
    FROM judged_texts
    WHERE source = 'log'
),
raw_songs AS (
    SELECT
        * EXCLUDE (doc),
        TRY_CAST(doc ->> 'num_songs' AS INTEGER) AS num_songs,
        doc ->> 'artist_id' AS artist_id,
        doc ->> 'artist_name' AS artist_name,
        TRY_CAST(doc ->> 'artist_latitude' AS DOUBLE) AS artist_latitude,
        TRY_CAST(doc ->> 'artist_longitude' AS DOUBLE) AS artist_longitude,
        doc ->> 'artist_location' AS artist_location,
        doc ->> 'song_id' AS song_id,
        doc ->> 'title' AS title,
        TRY_CAST(doc ->> 'duration' AS DOUBLE) AS duration,
        TRY_CAST(doc ->> 'year' AS INTEGER) AS year,
        regexp_full_match(file_path, 'song_data/[^/]*/[^/]*/[^/]*/[^/]*\.json') AS regular,
        greatest(
            0, strlen(artist_id), strlen(artist_name), strlen(artist_location), strlen(song_id), strlen(title)
        ) > 256 AS too_long
    FROM judged_texts
    WHERE source = 'song'
),

-- What the lake takes: the distinct readable records of the regular files.
lake_plays AS (
    SELECT DISTINCT * EXCLUDE (file_path, line_no, raw_text, arrived_at)
    FROM raw_logs
    WHERE regular AND flaw IS NULL AND page = 'NextSong'
),
lake_songs AS (
    SELECT DISTINCT * EXCLUDE (file_path, line_no, raw_text, arrived_at) FROM raw_songs WHERE regular AND flaw IS NULL
),
lake_facts AS (
    SELECT p.*, s.song_id, s.artist_id
    FROM lake_plays p
    LEFT JOIN lake_songs s ON s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length
)
