-- Each distinct record, with its deliveries.
SELECT
    * EXCLUDE (arrived_at), count(*) AS copies, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM log_records
GROUP BY ALL
