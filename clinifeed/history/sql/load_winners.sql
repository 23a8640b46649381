-- Each customer's latest candidate in each load.
FROM ({{operators/candidate_rows}})
QUALIFY row_number() OVER (
    PARTITION BY customer_id, load_date ORDER BY last_consulted_date DESC, id DESC) = 1
