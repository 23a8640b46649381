WITH dated AS (
    SELECT load_date, (load_date - last_consulted_date)::INTEGER AS lag,
        last_consulted_date < max(last_consulted_date) OVER (
            PARTITION BY customer_id ORDER BY load_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS out_of_order
    FROM staging_rows WHERE last_consulted_date IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY load_date ORDER BY lag) AS place,
        count(*) OVER (PARTITION BY load_date) AS total
    FROM dated
)
SELECT load_date, count(*) AS dated_rows,
    min(lag) FILTER (place * 100 >= total * 50) AS median_lag,
    min(lag) FILTER (place * 100 >= total * 95) AS p95_lag,
    max(lag) AS max_lag, count(*) FILTER (out_of_order) AS out_of_order_rows
FROM ranked GROUP BY load_date
