SELECT country, row_count, coalesce(m.country_name, 'Unknown Country') AS country_name,
    coalesce(m.allow_listed, false) AS allow_listed,
    CASE WHEN m.allow_listed THEN 'table_' || lower(m.country_name) END AS table_name
FROM (SELECT country, count(*) AS row_count FROM ({{operators/valid_records}}) GROUP BY country)
LEFT JOIN country_map m ON code = country
