WITH dated AS (
    SELECT country_code, customer_id, date_trunc('month', last_consulted_date)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY country_code, customer_id) AS first_month
    FROM ({{operators/routable_rows}}) WHERE last_consulted_date IS NOT NULL
), months AS (
    SELECT country_code, month_start, count(*) AS consultations,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (month_start = first_month) AS first_time_customers
    FROM dated GROUP BY country_code, month_start
)
SELECT *, (sum(consultations) OVER (
    PARTITION BY country_code ORDER BY month_start
    RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW))::BIGINT AS trailing_12_months
FROM months
