WITH contents AS (
    SELECT file_id, list(line_text ORDER BY line_id) AS content FROM feed_lines GROUP BY file_id
), copies AS (
    SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id,
        len(content) AS line_count
    FROM contents
)
SELECT c.*, coalesce(own.file_name = original.file_name, false) AS same_name
FROM copies c
LEFT JOIN feed_files own ON own.file_id = c.file_id
LEFT JOIN feed_files original ON original.file_id = c.original_file_id
WHERE c.file_id <> c.original_file_id
