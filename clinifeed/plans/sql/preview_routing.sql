SELECT id, customer_id, country, coalesce(m.country_name, 'Unknown Country') AS country_name,
    coalesce(allow_listed, false) AS allow_listed, 'table_' || lower(m.country_name) AS table_name,
    floor((DATE '2024-01-01' - dob) / 365)::INTEGER AS age,
    (DATE '2024-01-01' - last_consulted_date)::INTEGER AS days_since_last_consulted
FROM ({{plans/scan_unprocessed}})
LEFT JOIN country_map m ON code = trim(country, {{functions/white_space}})
