WITH winners AS ({{history/load_winners}})
SELECT n.customer_id, n.load_date, o.country AS old_country, o.last_consulted_date AS old_date,
    n.country AS new_country, n.last_consulted_date AS new_date,
    o.country <> n.country AS country_changed
FROM winners n ASOF JOIN winners o ON n.customer_id = o.customer_id AND n.load_date > o.load_date
WHERE n.last_consulted_date < o.last_consulted_date
