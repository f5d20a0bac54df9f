-- Each user's newest record, with the span of all their records.
SELECT
    userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
    min(start_time) OVER of_user AS first_seen,
    max(start_time) OVER of_user AS last_seen,
    coalesce(bool_or(level = 'paid') OVER of_user, false) AS ever_paid
FROM records
WHERE userid IS NOT NULL AND ts IS NOT NULL
WINDOW of_user AS (PARTITION BY userid)
QUALIFY row_number() OVER (of_user ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC) = 1
