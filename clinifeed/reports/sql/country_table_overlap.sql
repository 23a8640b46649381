WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY country_code) AS customers
    FROM (SELECT DISTINCT country_code, customer_id FROM ({{operators/routable_rows}}))
)
SELECT a.country_code AS code_a, b.country_code AS code_b, count(*) AS shared_customers,
    a.customers AS customers_a, b.customers AS customers_b,
    count(*) / (a.customers + b.customers - count(*)) AS overlap_share
FROM members a JOIN members b ON a.customer_id = b.customer_id AND a.country_code < b.country_code
GROUP BY a.country_code, b.country_code, a.customers, b.customers
