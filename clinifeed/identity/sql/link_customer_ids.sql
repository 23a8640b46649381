WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, dob, name FROM ({{identity/named_rows}}) WHERE name <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM holders a JOIN holders b USING (dob, name)
), reached(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM staging_rows
    UNION
    SELECT customer_id, b FROM reached JOIN links ON a = other
)
SELECT customer_id, min(other) AS person_id, count(*) AS id_count FROM reached GROUP BY customer_id
