SELECT customer_id, last_consulted_date, count(*) AS tied_rows,
    count(DISTINCT country) AS countries, arg_max(country, id) AS chosen_country
FROM (
    FROM ({{operators/candidate_rows}})
    QUALIFY last_consulted_date = max(last_consulted_date) OVER (PARTITION BY customer_id)
)
GROUP BY customer_id, last_consulted_date HAVING countries > 1
