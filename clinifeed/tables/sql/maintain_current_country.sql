WITH winners AS (
    SELECT customer_id, customer_name, country, last_consulted_date, load_date AS written_on
    FROM ({{operators/staged_records}})
    WHERE last_consulted_date IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY load_date DESC, last_consulted_date DESC, record_id DESC) = 1
)
FROM winners
UNION ALL
SELECT *, NULL FROM stored_current_country ANTI JOIN winners USING (customer_id)
