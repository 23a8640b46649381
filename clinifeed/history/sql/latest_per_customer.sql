SELECT customer_id, customer_name, country, last_consulted_date
FROM ({{operators/candidate_rows}})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_consulted_date DESC, id DESC) = 1
