-- Compares all names of a birth date. DuckDB's levenshtein counts bytes, so edits are spelled out.
WITH holders AS (
    SELECT DISTINCT customer_id, dob, name FROM ({{identity/named_rows}}) WHERE name <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
    min((a.name <> b.name)::INTEGER) AS distance
FROM holders a JOIN holders b ON a.dob = b.dob AND a.customer_id < b.customer_id
WHERE abs(length(a.name) - length(b.name)) <= 1 AND list_bool_or([
    left(a.name, n) = left(b.name, n) AND (
        substr(a.name, n + 2) IN (substr(b.name, n + 1), substr(b.name, n + 2))
        OR substr(a.name, n + 1) = substr(b.name, n + 2))
    FOR n IN range(length(a.name) + 1)])
GROUP BY ALL
