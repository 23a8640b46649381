WITH long_lines AS (
    SELECT file_id, min(line_id) AS long_line FROM ({{operators/text_lines}})
    WHERE shape = 'long' GROUP BY file_id
), cleaned AS (
    SELECT file_id, count(*) AS valid_rows,
        min(line_id) FILTER ({{operators/is_too_wide}}) AS wide_line
    FROM ({{plans/preprocess_feed}}) GROUP BY file_id
)
SELECT file_id, file_name,
    CASE WHEN h.status = 'empty' THEN 'empty' WHEN h.status = 'invalid' THEN 'bad_header'
        WHEN long_line IS NOT NULL THEN 'long_line' WHEN wide_line IS NOT NULL THEN 'too_wide'
        ELSE 'loaded' END AS status,
    coalesce(long_line, wide_line) AS faulty_line_id, data_lines,
    CASE WHEN wide_line IS NULL THEN coalesce(valid_rows, 0) ELSE 0 END AS staged_rows
FROM ({{quality/check_feed_headers}}) h
LEFT JOIN long_lines USING (file_id) LEFT JOIN cleaned USING (file_id)
