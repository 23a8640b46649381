WITH candidates AS (
    SELECT c.*, 'table_' || lower(country_name) AS table_name
    FROM ({{operators/candidate_rows}}) c
    LEFT JOIN country_map ON code = trim(country, {{functions/white_space}})
), at_first AS (
    SELECT DISTINCT ON (customer_id) * FROM candidates WHERE processed
    ORDER BY last_consulted_date DESC, id DESC
), at_last AS (
    SELECT DISTINCT ON (customer_id) * FROM candidates ORDER BY last_consulted_date DESC, id DESC
)
SELECT customer_id, l.table_name, l.id AS staging_id, l.customer_name, l.last_consulted_date,
    floor((DATE '2024-01-01' - l.dob) / 365)::INTEGER AS age, f.table_name AS previous_table_name
FROM at_last l LEFT JOIN at_first f USING (customer_id)
WHERE l.table_name IS NOT NULL
