SELECT record_id, customer_id,
    trim(s.country, {{functions/white_space}}) AS stored_country,
    trim(v.country, {{functions/white_space}}) AS seen_country, v.last_consulted_date
FROM ({{operators/valid_records}}) v JOIN stored_current_country s USING (customer_id)
WHERE v.last_consulted_date > s.last_consulted_date
    AND stored_country <> '' AND seen_country <> '' AND stored_country <> seen_country
