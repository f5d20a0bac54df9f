-- The holes before each item number of a session.
SELECT
    sessionid AS session_id,
    previous + 1 AS first_missing,
    iteminsession - 1 AS last_missing,
    iteminsession::BIGINT - previous - 1 AS missing_items
FROM (
    SELECT *, lag(iteminsession, 1, -1) OVER (PARTITION BY sessionid ORDER BY iteminsession) AS previous
    FROM log_records
    WHERE sessionid IS NOT NULL AND iteminsession >= 0
)
WHERE iteminsession - 1 > previous
