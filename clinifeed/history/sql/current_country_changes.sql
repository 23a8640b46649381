SELECT w.customer_id,
    CASE
        WHEN s.customer_id IS NULL THEN 'insert'
        WHEN s.customer_name = w.customer_name AND s.country = w.country
            AND s.last_consulted_date = w.last_consulted_date THEN 'unchanged'
        ELSE 'update'
    END AS change_type,
    s.customer_name AS old_name, s.country AS old_country, s.last_consulted_date AS old_date,
    w.customer_name AS new_name, w.country AS new_country, w.last_consulted_date AS new_date
FROM ({{operators/unprocessed_winners}}) w
LEFT JOIN stored_current_country s ON s.customer_id = w.customer_id
