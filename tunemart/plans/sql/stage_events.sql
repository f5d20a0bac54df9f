-- The log lines that staging takes, given paths that name the keys in the order of the columns.
SELECT
    artist, auth, firstname, gender, iteminsession, lastname,
    TRY_CAST(trunc(length) AS DECIMAL(18, 0)) AS length,
    level, location, method, page,
    TRY_CAST(trunc(registration) AS DECIMAL(18, 0)) AS registration,
    sessionid, song, status, ts, useragent, userid
FROM raw_logs
WHERE flaw IS NULL AND NOT too_long
