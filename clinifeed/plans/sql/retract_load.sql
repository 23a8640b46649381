WITH history AS (
    SELECT *, load_date = '2023-10-01' AS removed,
        CASE WHEN last_consulted_date IS NOT NULL AND country IS NOT NULL THEN
            struct_pack(load_date, last_consulted_date, id, customer_name, country) END AS candidate
    FROM staging_rows LEFT JOIN country_map ON code = trim(country, {{functions/white_space}})
), customers AS (
    SELECT customer_id, count(*) FILTER (removed) AS removed_rows,
        count(*) FILTER (NOT removed) AS staged_rows, count(code) FILTER (NOT removed) AS routed_rows,
        max(candidate) AS former, max(candidate) FILTER (NOT removed) AS restored
    FROM history GROUP BY customer_id
)
SELECT * EXCLUDE (former, restored), former.country AS old_country,
    former.last_consulted_date AS old_date, restored.customer_name AS current_name,
    restored.country AS current_country, restored.last_consulted_date AS current_consulted_date
FROM customers
