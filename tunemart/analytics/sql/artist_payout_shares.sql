-- Each artist's monthly share of the paid plays, with every play or every listener weighing the same.
WITH paid_plays AS (
    SELECT
        date_trunc('month', start_time)::DATE AS month_start,
        artist,
        userid,
        count(*) OVER (PARTITION BY month_start) AS all_plays,
        count(DISTINCT userid) OVER (PARTITION BY month_start) AS all_users,
        count(*) OVER (PARTITION BY month_start, userid) AS user_plays
    FROM plays
    WHERE level = 'paid' AND ts IS NOT NULL AND userid IS NOT NULL AND artist IS NOT NULL
)
SELECT
    month_start,
    artist,
    count(*) AS paid_plays,
    count(DISTINCT userid) AS paying_listeners,
    sum(1 / all_plays) AS pro_rata_share,
    sum(1 / user_plays / all_users) AS user_centric_share
FROM paid_plays
GROUP BY month_start, artist
