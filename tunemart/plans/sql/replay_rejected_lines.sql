-- The rejected log lines that are objects, with every value that does not fit its column cleared.
SELECT
    if(strlen(artist) <= 256, artist, NULL) AS artist,
    if(strlen(auth) <= 256, auth, NULL) AS auth,
    if(strlen(firstname) <= 256, firstname, NULL) AS firstname,
    if(strlen(gender) <= 256, gender, NULL) AS gender,
    if(regexp_full_match(raw_text ->> 'itemInSession', '-?[0-9]+'), iteminsession, NULL) AS iteminsession,
    if(strlen(lastname) <= 256, lastname, NULL) AS lastname,
    TRY_CAST(trunc(length) AS DECIMAL(18, 0)) AS length,
    if(strlen(level) <= 256, level, NULL) AS level,
    if(strlen(location) <= 256, location, NULL) AS location,
    if(strlen(method) <= 256, method, NULL) AS method,
    if(strlen(page) <= 256, page, NULL) AS page,
    TRY_CAST(trunc(registration) AS DECIMAL(18, 0)) AS registration,
    if(regexp_full_match(raw_text ->> 'sessionId', '-?[0-9]+'), sessionid, NULL) AS sessionid,
    if(strlen(song) <= 256, song, NULL) AS song,
    if(regexp_full_match(raw_text ->> 'status', '-?[0-9]+'), status, NULL) AS status,
    if(regexp_full_match(raw_text ->> 'ts', '-?[0-9]+'), ts, NULL) AS ts,
    if(strlen(useragent) <= 256, useragent, NULL) AS useragent,
    userid,
    file_path,
    line_no
FROM raw_logs
WHERE flaw = 'wrong_type' OR too_long
