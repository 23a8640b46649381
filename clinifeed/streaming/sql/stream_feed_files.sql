WITH staged AS (
    SELECT file_id, count(*) AS staged_rows, count(code) AS routed_rows
    FROM ({{plans/staged_lines}})
    LEFT JOIN country_map ON code = trim(country, {{functions/white_space}})
    GROUP BY file_id
)
SELECT file_id,
    CASE
        WHEN file_id NOT IN (
            SELECT file_id FROM ({{operators/file_headers}}) WHERE business_names = expected
        ) THEN 'bad_header'
        WHEN file_id IN (SELECT file_id FROM ({{operators/text_lines}}) WHERE shape = 'long')
            THEN 'long_line'
        WHEN staged.staged_rows IS NULL
            AND file_id IN (SELECT file_id FROM ({{plans/preprocess_feed}})) THEN 'too_wide'
        ELSE 'loaded'
    END AS status,
    coalesce(staged_rows, 0) AS staged_rows, coalesce(routed_rows, 0) AS routed_rows
FROM feed_files SEMI JOIN feed_lines USING (file_id) LEFT JOIN staged USING (file_id)
