-- The lines are given the name of the records table, so that the same SQL cleans them.
WITH headers AS (
    SELECT file_id, [lower(trim(name, {{functions/white_space}})) FOR name IN header] AS names,
        [lower(name) FOR name IN expected] AS wanted
    FROM ({{operators/file_headers}}) WHERE business_names <> expected
), feed_records AS (
    SELECT line_id, file_id, len(fields) > len(names) AS is_long,
        fields[list_position(names, 'customer_name')] AS customer_name,
        fields[list_position(names, 'customer_id')] AS customer_id,
        fields[list_position(names, 'open_date')] AS open_date,
        fields[list_position(names, 'last_consulted_date')] AS last_consulted_date,
        fields[list_position(names, 'vaccination_id')] AS vaccination_id,
        fields[list_position(names, 'dr_name')] AS dr_name,
        fields[list_position(names, 'state')] AS state,
        fields[list_position(names, 'country')] AS country,
        fields[list_position(names, 'dob')] AS dob,
        fields[list_position(names, 'is_active')] AS is_active
    FROM ({{operators/split_lines}}) JOIN headers USING (file_id)
    WHERE place > 1 AND list_has_all(names, wanted)
        AND len([name FOR name IN names IF list_contains(wanted, name)]) = 10
)
SELECT * EXCLUDE (is_long, markers),
    CASE WHEN is_long THEN 'long_line'
        WHEN line_id NOT IN (SELECT line_id FROM ({{operators/valid_records}})) THEN 'invalid'
        WHEN {{operators/is_too_wide}} THEN 'too_wide' ELSE 'rescued' END AS status
FROM ({{operators/typed_records}})
