WITH staged AS (
    FROM ({{plans/staged_lines}}) JOIN feed_files USING (file_id)
), placed AS (
    FROM staged
    WHERE last_consulted_date IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY load_date DESC, last_consulted_date DESC, file_id DESC, line_id DESC) = 1
)
SELECT s.line_id, s.load_date, s.customer_id, true AS processed,
    'table_' || lower(country_name) AS table_name,
    CASE WHEN code IS NOT NULL THEN floor((s.load_date - s.dob) / 365)::INTEGER END AS age,
    CASE WHEN code IS NOT NULL THEN (s.load_date - s.last_consulted_date)::INTEGER END
        AS days_since_last_consulted,
    p.customer_name AS current_name, p.country AS current_country,
    p.last_consulted_date AS current_consulted_date
FROM staged s
LEFT JOIN country_map ON code = trim(s.country, {{functions/white_space}})
LEFT JOIN placed p ON p.customer_id = s.customer_id
