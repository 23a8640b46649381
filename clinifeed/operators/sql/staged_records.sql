-- The valid feed records with their codes unpadded.
SELECT * REPLACE (
    rtrim(vaccination_id, ' ') AS vaccination_id, rtrim(state, ' ') AS state,
    rtrim(country, ' ') AS country, rtrim(is_active, ' ') AS is_active
)
FROM ({{operators/valid_records}})
