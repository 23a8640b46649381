-- The archived lines that reach staging, as it holds them.
SELECT * REPLACE (
    customer_name[1:255] AS customer_name, dr_name[1:255] AS dr_name,
    rtrim(vaccination_id, ' ') AS vaccination_id, rtrim(state, ' ') AS state,
    rtrim(country, ' ') AS country, rtrim(is_active, ' ') AS is_active
)
FROM ({{plans/preprocess_feed}})
QUALIFY count(*) FILTER ({{operators/is_too_wide}}) OVER (PARTITION BY file_id) = 0
