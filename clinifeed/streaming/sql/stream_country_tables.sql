SELECT id AS staging_id, table_name, customer_name, customer_id, open_date, last_consulted_date,
    vaccination_id, dr_name, state, country, dob, is_active,
    floor((load_date - dob) / 365)::INTEGER AS age,
    (load_date - last_consulted_date)::INTEGER AS days_since_last_consulted
FROM ({{operators/routable_rows}})
