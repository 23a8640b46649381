WITH stored AS (
    SELECT 'staging' AS table_name, customer_id, last_consulted_date
    FROM ({{operators/staged_records}})
    UNION ALL
    SELECT 'current_country', customer_id, last_consulted_date
    FROM ({{tables/maintain_current_country}}) WHERE written_on IS NOT NULL
    UNION ALL
    SELECT table_name, customer_id, last_consulted_date FROM ({{tables/maintain_country_tables}})
)
SELECT table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    coalesce(sum(last_consulted_date - DATE '1970-01-01'), 0)::BIGINT AS date_total,
    CASE WHEN table_name = 'staging' THEN 0::BIGINT END AS unprocessed_rows
FROM stored GROUP BY table_name
