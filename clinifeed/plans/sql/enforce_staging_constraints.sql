WITH checked AS (
    SELECT load_date,
        customer_name IS NULL OR customer_id IS NULL OR open_date IS NULL AS lacking,
        coalesce(({{operators/is_too_wide}}) OR length(rtrim(customer_id, ' ')) > 18, false) AS wide,
        NOT lacking AND length(customer_id) <= 18 AS valid
    FROM ({{operators/typed_records}})
), attempts AS (
    SELECT load_date, attempt, count(*) FILTER (attempt = 1 OR valid) AS submitted_rows,
        count(*) FILTER (attempt = 1 AND lacking) AS null_rows,
        count(*) FILTER ((attempt = 1 OR valid) AND wide) AS wide_rows,
        null_rows + wide_rows = 0 AS accepted
    FROM (SELECT *, unnest([1, 2]) AS attempt FROM checked) GROUP BY load_date, attempt
), made AS (
    FROM attempts
    QUALIFY attempt = 1 OR NOT first_value(accepted) OVER (PARTITION BY load_date ORDER BY attempt)
)
SELECT unnest(['records', 'bulk']) AS write_path, *,
    (sum(submitted_rows * accepted::INTEGER) OVER (ORDER BY load_date, attempt))::BIGINT AS stored_rows
FROM made
