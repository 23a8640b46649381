-- The typed feed records that cleaning keeps.
SELECT * EXCLUDE (markers)
FROM ({{operators/typed_records}})
WHERE customer_name IS NOT NULL AND open_date IS NOT NULL AND length(customer_id) <= 18
