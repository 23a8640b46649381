-- The data lines of files with a valid header, as text columns.
SELECT line_id, file_id, len(fields)::INTEGER AS field_count,
    CASE sign(len(fields) - len(header)) WHEN -1 THEN 'short' WHEN 0 THEN 'complete' ELSE 'long' END
        AS shape,
    fields[list_position(header, 'H')] AS record_type,
    fields[list_position(header, 'Customer_Name')] AS customer_name,
    fields[list_position(header, 'Customer_Id')] AS customer_id,
    fields[list_position(header, 'Open_Date')] AS open_date,
    fields[list_position(header, 'Last_Consulted_Date')] AS last_consulted_date,
    fields[list_position(header, 'Vaccination_Id')] AS vaccination_id,
    fields[list_position(header, 'Dr_Name')] AS dr_name,
    fields[list_position(header, 'State')] AS state,
    fields[list_position(header, 'Country')] AS country,
    fields[list_position(header, 'DOB')] AS dob,
    fields[list_position(header, 'Is_Active')] AS is_active
FROM ({{operators/split_lines}})
JOIN ({{operators/file_headers}}) USING (file_id)
WHERE place > 1 AND business_names = expected
