-- The staging rows of configured countries.
SELECT s.*, code AS country_code, allow_listed, 'table_' || lower(country_name) AS table_name
FROM staging_rows s
JOIN country_map ON code = trim(country, {{functions/white_space}})
