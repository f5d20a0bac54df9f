-- Each user's latest play, or else their stored row, and how the two compare.
WITH stored AS (
    SELECT userid, [first_name, last_name, gender, level] AS before
    FROM stored_users
    QUALIFY row_number() OVER (
        PARTITION BY userid ORDER BY level DESC, last_name DESC, first_name DESC, gender DESC
    ) = 1
),
latest AS (
    SELECT userid, [firstname, lastname, gender, level] AS after
    FROM plays
    WHERE userid IS NOT NULL AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY userid ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC
    )
)
SELECT
    userid AS user_id,
    coalesce(after, before)[1] AS first_name,
    coalesce(after, before)[2] AS last_name,
    coalesce(after, before)[3] AS gender,
    coalesce(after, before)[4] AS level,
    CASE
        WHEN before IS NULL THEN 'inserted'
        WHEN after IS NULL THEN 'kept'
        WHEN before IS NOT DISTINCT FROM after THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM stored FULL JOIN latest USING (userid)
