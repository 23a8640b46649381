WITH ranked AS (
    SELECT *, {{functions/white_space}} AS blank, row_number() OVER (
        PARTITION BY customer_id ORDER BY last_consulted_date DESC NULLS LAST, id DESC) AS place
    FROM staging_rows
)
SELECT arg_min(customer_name, place) FILTER (trim(customer_name, blank) <> '') AS customer_name,
    customer_id, min(open_date) AS open_date, max(last_consulted_date) AS last_consulted_date,
    arg_min(vaccination_id, place) FILTER (trim(vaccination_id, blank) <> '') AS vaccination_id,
    arg_min(dr_name, place) FILTER (trim(dr_name, blank) <> '') AS dr_name,
    arg_min(state, place) FILTER (trim(state, blank) <> '') AS state,
    arg_min(country, place) FILTER (trim(country, blank) <> '') AS country,
    arg_min(dob, place) FILTER (dob IS NOT NULL) AS dob,
    arg_min(is_active, place) FILTER (trim(is_active, blank) <> '') AS is_active,
    count(*) AS row_count
FROM ranked GROUP BY customer_id
