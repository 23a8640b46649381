WITH lengths AS (
    SELECT load_date, record_id, column_name, length(rtrim(value, ' ')) AS length,
        CASE WHEN column_name LIKE '%name' THEN 255 WHEN column_name = 'is_active' THEN 1 ELSE 5 END
            AS width
    FROM ({{operators/valid_records}})
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (customer_name, dr_name, vaccination_id, state, country, is_active))
), summaries AS (
    SELECT load_date, column_name, count(*) FILTER (length > width) AS violations,
        max(length)::INTEGER AS longest, min(record_id) FILTER (length > width) AS first_record_id
    FROM lengths GROUP BY load_date, column_name
)
SELECT *, max(violations) OVER (PARTITION BY load_date) = 0 AS batch_accepted FROM summaries
