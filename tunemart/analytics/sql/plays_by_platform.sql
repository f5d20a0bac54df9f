-- Each month's plays by the first item in the user agent's brackets.
SELECT *, plays / sum(plays) OVER (PARTITION BY month_start) AS play_share
FROM (
    SELECT
        date_trunc('month', start_time)::DATE AS month_start,
        coalesce(nullif(trim(regexp_extract(useragent, '\(([^;)]*)[;)]', 1), ' '), ''), 'unknown') AS platform,
        count(*) AS plays,
        count(DISTINCT userid) AS listeners
    FROM plays
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
