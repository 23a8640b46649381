SELECT country_code,
    (floor(floor((DATE '2024-01-01' - dob) / 365) / 10) * 10)::INTEGER AS age_band,
    count(*) AS consultations, count(DISTINCT customer_id) AS customers,
    avg(DATE '2024-01-01' - last_consulted_date) AS mean_days_since_consulted
FROM ({{operators/routable_rows}}) GROUP BY ALL
