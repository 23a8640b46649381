WITH cells AS (
    SELECT record_id, load_date, column_name,
        CASE WHEN delivered NOT IN ({{functions/missing_markers}}) THEN delivered END AS value
    FROM feed_records
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (
        customer_name, customer_id, open_date, last_consulted_date,
        vaccination_id, dr_name, state, country, dob, is_active))
), judged AS (
    SELECT c.*, count(*) OVER (PARTITION BY c.load_date, column_name, value) AS frequency,
        CASE column_name WHEN 'open_date' THEN open_date IS NULL WHEN 'dob' THEN dob IS NULL
            WHEN 'last_consulted_date' THEN last_consulted_date IS NULL END AS no_date
    FROM cells c JOIN ({{operators/typed_records}}) USING (record_id)
)
SELECT load_date, column_name, count(*) - count(value) AS missing, count(value) AS present,
    count(*) FILTER (value <> trim(value, {{functions/white_space}})) AS padded,
    count(value) FILTER (no_date) AS unreadable, count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS longest,
    first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM judged GROUP BY load_date, column_name
