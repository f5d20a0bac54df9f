-- The calendar fields of each play, with Sunday as weekday 1.
SELECT
    start_time,
    strftime(start_time, '%Y-%m-%d') AS play_date,
    hour(start_time)::INTEGER AS hour,
    day(start_time)::INTEGER AS day,
    week(start_time)::INTEGER AS week,
    month(start_time)::INTEGER AS month,
    year(start_time)::INTEGER AS year,
    (dayofweek(start_time) + 1)::INTEGER AS weekday
FROM plays
