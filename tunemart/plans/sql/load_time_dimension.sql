-- The calendar fields of the fact's distinct start times, with Sunday as weekday '0'.
SELECT DISTINCT
    start_time,
    hour(start_time)::INTEGER AS hour,
    day(start_time)::INTEGER AS day,
    week(start_time)::INTEGER AS week,
    month(start_time)::VARCHAR AS month,
    year(start_time)::INTEGER AS year,
    dayofweek(start_time)::VARCHAR AS weekday
FROM staged_plays
WHERE complete
