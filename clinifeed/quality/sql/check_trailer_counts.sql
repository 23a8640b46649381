WITH lines AS (
    SELECT *, regexp_full_match(line_text, '\|?T\|[0-9]{1,18}') AS is_trailer,
        NOT regexp_matches(line_text, '[0-9]') AS is_header_like
    FROM feed_lines WHERE line_text <> ''
), files AS (
    SELECT file_id,
        string_split(arg_max(line_text, line_id) FILTER (is_trailer), '|')[-1]::BIGINT
            AS declared_lines,
        arg_min(is_header_like, line_id) AS has_header,
        count(*) FILTER (NOT is_trailer) - has_header::INTEGER AS detail_lines,
        arg_max(is_trailer, line_id) AS ends_with_trailer
    FROM lines GROUP BY file_id
)
SELECT file_id, declared_lines, detail_lines,
    CASE WHEN declared_lines IS NULL THEN 'no_trailer'
        WHEN NOT ends_with_trailer THEN 'lines_after_trailer'
        WHEN detail_lines < declared_lines THEN 'lines_missing'
        WHEN detail_lines > declared_lines THEN 'lines_surplus'
        WHEN NOT has_header THEN 'header_missing' ELSE 'complete' END AS status
FROM files
