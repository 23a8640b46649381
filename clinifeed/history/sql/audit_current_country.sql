WITH expected AS (
    SELECT DISTINCT ON (customer_id) * FROM ({{operators/candidate_rows}}) WHERE processed
    ORDER BY last_consulted_date DESC, id DESC
)
SELECT coalesce(s.customer_id, e.customer_id) AS customer_id,
    CASE
        WHEN s.customer_id IS NULL THEN 'missing'
        WHEN e.customer_id IS NULL THEN 'orphan'
        WHEN s.last_consulted_date IS NULL OR s.last_consulted_date < e.last_consulted_date
            THEN 'stale'
        WHEN s.last_consulted_date > e.last_consulted_date THEN 'ahead'
        WHEN s.customer_name = e.customer_name AND s.country = e.country THEN 'same'
        ELSE 'differs'
    END AS status,
    s.country AS stored_country, s.last_consulted_date AS stored_date,
    e.country AS expected_country, e.last_consulted_date AS expected_date
FROM stored_current_country s FULL JOIN expected e ON s.customer_id = e.customer_id
