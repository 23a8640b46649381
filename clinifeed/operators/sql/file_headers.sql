-- Each file's header names, with and without the envelope.
SELECT file_id, header, expected,
    CASE WHEN list_contains(named, 'H')
        THEN named[:list_position(named, 'H') - 1] || named[list_position(named, 'H') + 1:]
        ELSE named END AS business_names
FROM (
    SELECT file_id, fields AS header,
        CASE WHEN fields[1] = '' THEN fields[2:] ELSE fields END AS named,
        ['Customer_Name', 'Customer_Id', 'Open_Date', 'Last_Consulted_Date', 'Vaccination_Id',
         'Dr_Name', 'State', 'Country', 'DOB', 'Is_Active'] AS expected
    FROM ({{operators/split_lines}}) WHERE place = 1
)
