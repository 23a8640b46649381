SELECT s.id, s.customer_id, s.id > ({{tables/high_water_mark}}) AS processed,
    r.table_name, r.age, r.days_since_last_consulted,
    c.country AS current_country, c.last_consulted_date AS current_consulted_date
FROM staging_rows s
LEFT JOIN ({{plans/fill_country_tables}}) r ON r.staging_id = s.id
LEFT JOIN ({{tables/upsert_current_country}}) c ON c.customer_id = s.customer_id
WHERE NOT s.processed
