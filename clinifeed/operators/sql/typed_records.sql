-- All feed records, with missing markers and unreadable dates as null.
SELECT * REPLACE (
    CASE WHEN NOT list_contains(markers, customer_name) THEN customer_name END AS customer_name,
    CASE WHEN NOT list_contains(markers, customer_id) THEN customer_id END AS customer_id,
    CASE WHEN regexp_full_match(open_date, '[0-9]{8}') AND open_date[1:4] <> '0000'
        THEN try_strptime(open_date, '%Y%m%d')::DATE END AS open_date,
    CASE WHEN regexp_full_match(last_consulted_date, '[0-9]{8}')
            AND last_consulted_date[1:4] <> '0000'
        THEN try_strptime(last_consulted_date, '%Y%m%d')::DATE END AS last_consulted_date,
    CASE WHEN NOT list_contains(markers, vaccination_id) THEN vaccination_id END AS vaccination_id,
    CASE WHEN NOT list_contains(markers, dr_name) THEN dr_name END AS dr_name,
    CASE WHEN NOT list_contains(markers, state) THEN state END AS state,
    CASE WHEN NOT list_contains(markers, country) THEN country END AS country,
    CASE WHEN regexp_matches(dob, '^[0-9]{8}') AND dob[5:8] <> '0000'
        THEN try_strptime(dob[1:8], '%d%m%Y')::DATE END AS dob,
    CASE WHEN NOT list_contains(markers, is_active) THEN is_active END AS is_active
)
FROM (SELECT *, [{{functions/missing_markers}}] AS markers FROM feed_records)
