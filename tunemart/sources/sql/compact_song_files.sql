-- The song files of each folder.
SELECT
    regexp_extract(file_path, '^(.*)/', 1) AS folder,
    count(*) AS file_count,
    sum(strlen(body))::BIGINT AS body_bytes,
    count(DISTINCT body) AS distinct_bodies,
    max(arrived_at) AS last_arrived_at
FROM song_files
GROUP BY folder
