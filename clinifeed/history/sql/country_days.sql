-- Each customer's country on each consultation day, next to that of the day before.
SELECT *, lag(country_code) OVER in_order AS previous_code, lag(day) OVER in_order AS previous_day
FROM (
    SELECT customer_id, last_consulted_date AS day, arg_max(country_code, id) AS country_code
    FROM ({{operators/routable_rows}}) WHERE last_consulted_date IS NOT NULL GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY day)
