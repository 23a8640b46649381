SELECT record_id, load_date,
    CASE
        WHEN coalesce(customer_name, '') IN ({{functions/missing_markers}}) THEN 'missing_name'
        WHEN coalesce(customer_id, '') IN ({{functions/missing_markers}}) THEN 'missing_id'
        WHEN coalesce(open_date, '') IN ({{functions/missing_markers}}) THEN 'missing_open_date'
        WHEN length(customer_id) > 18 THEN 'id_too_long'
        ELSE 'bad_open_date'
    END AS reason,
    customer_name, customer_id, open_date
FROM feed_records ANTI JOIN ({{operators/valid_records}}) USING (record_id)
