SELECT * EXCLUDE (processed), bool_or(processed) OVER same AS processed, count(*) OVER same AS copies
FROM staging_rows
WINDOW same AS (
    PARTITION BY customer_name, customer_id, open_date, last_consulted_date,
        vaccination_id, dr_name, state, country, dob, is_active)
QUALIFY id = min(id) OVER same
