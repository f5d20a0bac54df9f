-- The raw texts that staging refuses, with the first reason that applies.
SELECT source, file_path, line_no, coalesce(flaw, 'too_long') AS reason, raw_text
FROM (FROM raw_logs UNION ALL BY NAME FROM raw_songs)
WHERE flaw IS NOT NULL OR too_long
