SELECT id AS staging_id, table_name, customer_name, customer_id, open_date, last_consulted_date,
    vaccination_id, dr_name, state, country, dob, is_active,
    floor((DATE '2024-01-01' - dob) / 365)::INTEGER AS age,
    (DATE '2024-01-01' - last_consulted_date)::INTEGER AS days_since_last_consulted
FROM ({{operators/routable_rows}})
WHERE NOT processed AND id > ({{tables/high_water_mark}})
