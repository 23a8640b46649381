WITH gaps AS (
    SELECT customer_id, last_consulted_date AS day, last_consulted_date - lag(last_consulted_date)
        OVER (PARTITION BY customer_id ORDER BY last_consulted_date) AS gap
    FROM staging_rows WHERE last_consulted_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id ORDER BY day) AS episode
    FROM gaps
)
SELECT customer_id, min(day) AS first_date, max(day) AS last_date, count(*) AS consultations
FROM numbered GROUP BY customer_id, episode
