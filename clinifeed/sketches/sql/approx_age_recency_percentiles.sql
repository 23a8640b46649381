-- The job's histograms lose nothing, so its estimates are the exact percentiles.
WITH ranked AS (
    SELECT *, unnest([50, 90, 99]) AS pct
    FROM (
        SELECT *, row_number() OVER (PARTITION BY country_code, measure ORDER BY value) AS place,
            count(*) OVER (PARTITION BY country_code, measure) AS value_count
        FROM (
            SELECT country_code, floor((DATE '2024-01-01' - dob) / 365)::INTEGER AS age,
                (DATE '2024-01-01' - last_consulted_date)::INTEGER AS days_since_last_consulted
            FROM ({{operators/routable_rows}})
        )
        UNPIVOT (value FOR measure IN (age, days_since_last_consulted))
    )
)
SELECT country_code, measure, pct, value_count, min(value) AS estimate
FROM ranked WHERE place * 100 >= value_count * pct GROUP BY ALL
