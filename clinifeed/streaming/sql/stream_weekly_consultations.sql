SELECT country_code,
    last_consulted_date - (isodow(last_consulted_date) - 1)::INTEGER AS week_start,
    count(*) AS consultations, max(load_date) AS last_load_date
FROM ({{operators/routable_rows}}) WHERE last_consulted_date IS NOT NULL GROUP BY ALL
