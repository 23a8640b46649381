SELECT customer_id, customer_name, coalesce(country_name, 'Unknown Country') AS country_name,
    dr_name, is_active, last_consulted_date,
    (DATE '2024-01-01' - last_consulted_date)::INTEGER AS days_since_last_consulted
FROM (
    SELECT DISTINCT ON (customer_id) * FROM staging_rows WHERE last_consulted_date IS NOT NULL
    ORDER BY last_consulted_date DESC, id DESC
)
LEFT JOIN country_map ON code = trim(country, {{functions/white_space}})
WHERE days_since_last_consulted > 365
