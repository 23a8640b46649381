WITH numbered AS (
    SELECT *, count(*) FILTER (country_code IS DISTINCT FROM previous_code)
        OVER (PARTITION BY customer_id ORDER BY day) AS stay
    FROM ({{history/country_days}})
)
SELECT customer_id, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY customer_id ORDER BY stay) AS valid_to,
    country_code, count(*) AS consultation_days
FROM numbered GROUP BY customer_id, stay, country_code
