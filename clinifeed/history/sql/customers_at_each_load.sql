WITH held AS (
    SELECT country, load_date AS since,
        lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS replaced_on
    FROM ({{history/load_winners}})
)
SELECT load_date, country, count(*) AS customers
FROM (SELECT DISTINCT load_date FROM staging_rows)
JOIN held ON since <= load_date AND load_date < coalesce(replaced_on, DATE 'infinity')
GROUP BY load_date, country
