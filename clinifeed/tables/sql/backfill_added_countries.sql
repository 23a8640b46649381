SELECT id AS staging_id, table_name, customer_id,
    floor((run_date - dob) / 365)::INTEGER AS age,
    (run_date - last_consulted_date)::INTEGER AS days_since_last_consulted,
    NOT allow_listed AS backfilled
FROM (
    SELECT *, CASE WHEN allow_listed THEN load_date ELSE DATE '2024-01-01' END AS run_date
    FROM ({{operators/routable_rows}}) WHERE processed
)
