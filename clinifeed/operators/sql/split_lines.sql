-- The non-empty lines of the archive as lists of values; place 1 is a file's header.
SELECT line_id, file_id, place, [
    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(
        '|' || CASE WHEN place = 1 AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END,
        '\|("(?:[^"]|"")*"|[^|]*)', 1)
] AS fields
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS place
    FROM feed_lines WHERE line_text <> ''
)
