SELECT id, customer_id, country, load_date,
    CASE
        WHEN country IS NULL THEN 'missing'
        WHEN stripped = '' THEN 'blank'
        WHEN translate(stripped, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            IN (SELECT code FROM country_map) THEN 'wrong_case'
        ELSE 'unmapped'
    END AS reason
FROM (SELECT *, trim(country, {{functions/white_space}}) AS stripped FROM staging_rows)
ANTI JOIN ({{operators/routable_rows}}) USING (id)
