-- The calendar fields of every fact row's start time, repeats included.
SELECT
    start_time,
    hour(start_time)::INT AS hour,
    day(start_time)::INT AS day,
    week(start_time)::INT AS week,
    month(start_time)::VARCHAR AS month,
    year(start_time)::INT AS year,
    dayofweek(start_time)::VARCHAR AS weekday
FROM staged_facts
WHERE complete
