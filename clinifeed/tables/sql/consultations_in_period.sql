SELECT * EXCLUDE (processed) FROM staging_rows
WHERE last_consulted_date BETWEEN DATE '2023-01-15' AND DATE '2023-03-31'
