SELECT id, rule, customer_id, days_off::INTEGER AS days_off
FROM (
    SELECT id, customer_id,
        open_date - last_consulted_date AS consulted_before_open,
        dob - last_consulted_date AS consulted_before_birth,
        dob - open_date AS opened_before_birth,
        last_consulted_date - load_date AS consulted_after_load,
        dob - load_date AS born_after_load
    FROM staging_rows
)
UNPIVOT (days_off FOR rule IN (
    consulted_before_open, consulted_before_birth, opened_before_birth,
    consulted_after_load, born_after_load))
WHERE days_off > 0
