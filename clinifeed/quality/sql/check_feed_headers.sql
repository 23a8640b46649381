WITH judged AS (
    SELECT file_id, business_names,
        list_min([n FOR n IN range(1, 12) IF business_names[n] IS DISTINCT FROM expected[n]])::INTEGER
            AS first_mismatch
    FROM ({{operators/file_headers}})
), sizes AS (
    SELECT file_id, count(*) - 1 AS data_lines FROM feed_lines WHERE line_text <> '' GROUP BY file_id
)
SELECT file_id, file_name,
    CASE WHEN business_names IS NULL THEN 'empty' WHEN first_mismatch IS NULL THEN 'valid'
        ELSE 'invalid' END AS status,
    first_mismatch, business_names[first_mismatch] AS found_name,
    coalesce(data_lines, 0) AS data_lines
FROM feed_files LEFT JOIN judged USING (file_id) LEFT JOIN sizes USING (file_id)
