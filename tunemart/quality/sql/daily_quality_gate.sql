-- Each day's delivered plays, held if more than 1% of them lack a user.
SELECT
    *,
    if(null_users * 100 > plays, 'held', 'published') AS status,
    if(null_users * 100 > plays, 0, plays) AS published_rows,
    if(null_users * 100 > plays, plays, 0) AS held_rows
FROM (
    SELECT arrived_at::DATE AS batch_date, count(*) AS plays, count(*) - count(userid) AS null_users
    FROM plays
    GROUP BY batch_date
)
