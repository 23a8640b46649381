-- The staging rows that can place a customer.
SELECT * FROM staging_rows WHERE last_consulted_date IS NOT NULL AND country IS NOT NULL
