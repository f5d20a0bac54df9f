-- Each log file, which is loaded only if all its lines are readable or blank.
SELECT
    file_path,
    count(*) AS total_lines,
    count(flaw) AS unreadable_lines,
    min(line_no) FILTER (flaw IS NOT NULL) AS first_bad_line,
    if(count(flaw) > 0, 'failed', 'loaded') AS status,
    if(count(flaw) > 0, 0, count(raw_text)) AS stored_rows
FROM log_lines LEFT JOIN raw_logs USING (file_path, line_no)
GROUP BY file_path
