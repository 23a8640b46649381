SELECT (3 - grouping(country_code) - grouping(state) - grouping(vaccination_id))::INTEGER AS depth,
    country_code, state, vaccination_id,
    count(*) AS consultations, count(DISTINCT customer_id) AS customers
FROM ({{operators/routable_rows}})
GROUP BY ROLLUP (country_code, state, vaccination_id) HAVING count(*) > 0
