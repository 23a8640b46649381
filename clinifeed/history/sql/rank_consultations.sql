SELECT id, customer_id, country, last_consulted_date,
    row_number() OVER (
        PARTITION BY customer_id ORDER BY last_consulted_date DESC NULLS LAST, id DESC
    ) AS recency_rank
FROM staging_rows
