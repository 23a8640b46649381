SELECT id AS staging_id, table_name, customer_id,
    floor((load_date - dob) / 365)::INTEGER AS old_age,
    (load_date - last_consulted_date)::INTEGER AS old_days,
    floor((DATE '2024-01-01' - dob) / 365)::INTEGER AS age,
    (DATE '2024-01-01' - last_consulted_date)::INTEGER AS days_since_last_consulted
FROM ({{operators/routable_rows}}) WHERE processed
