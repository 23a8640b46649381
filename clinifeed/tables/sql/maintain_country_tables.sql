WITH staging_rows AS ({{operators/staged_records}})
SELECT record_id, load_date, table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY load_date, record_id) AS country_row_id,
    customer_name, customer_id, open_date, last_consulted_date,
    vaccination_id, dr_name, state, country, dob, is_active,
    floor((load_date - dob) / 365)::INTEGER AS age,
    (load_date - last_consulted_date)::INTEGER AS days_since_last_consulted
FROM ({{operators/routable_rows}})
