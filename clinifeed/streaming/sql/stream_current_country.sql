SELECT customer_id, customer_name, country, last_consulted_date, record_id
FROM ({{operators/staged_records}})
WHERE last_consulted_date IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY last_consulted_date DESC, record_id DESC) = 1
