SELECT *, (row_number() OVER course)::INTEGER AS visit_number,
    (last_consulted_date - lag(last_consulted_date) OVER course)::INTEGER AS days_since_previous
FROM (
    SELECT DISTINCT customer_id, vaccination_id, last_consulted_date FROM staging_rows
    WHERE last_consulted_date IS NOT NULL AND vaccination_id <> ''
)
WINDOW course AS (PARTITION BY customer_id, vaccination_id ORDER BY last_consulted_date)
