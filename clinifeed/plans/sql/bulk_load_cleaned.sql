SELECT nullif(customer_name, '') AS customer_name, nullif(customer_id, '') AS customer_id,
    open_date, last_consulted_date, nullif(vaccination_id, '') AS vaccination_id,
    nullif(dr_name, '') AS dr_name, nullif(state, '') AS state, nullif(country, '') AS country,
    dob, nullif(is_active, '') AS is_active, false AS processed
FROM staging_rows
