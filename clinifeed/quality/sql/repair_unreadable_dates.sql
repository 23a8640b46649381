WITH cells AS (
    SELECT record_id, markers,
        unnest(['open_date', 'last_consulted_date', 'dob']) AS column_name,
        unnest([r.open_date, r.last_consulted_date, r.dob]) AS delivered,
        unnest([t.open_date, t.last_consulted_date, t.dob]) AS parsed
    FROM feed_records r JOIN ({{operators/typed_records}}) t USING (record_id)
), unreadable AS (
    SELECT *,
        translate(trim(delivered, {{functions/white_space}}), '０１２３４５６７８９', '0123456789') AS tidy,
        regexp_extract(tidy, '^(\d\d)[-/.]?(\d\d)[-/.]?(\d{4})', ['d', 'm', 'y']) AS birth,
        regexp_extract(tidy, '^(\d{4})[-/.]?(\d\d)[-/.]?(\d\d)(?:\.0)?$', ['y', 'm', 'd']) AS other,
        CASE WHEN column_name = 'dob' THEN birth['y'] || birth['m'] || birth['d']
            ELSE other['y'] || other['m'] || other['d'] END AS digits
    FROM cells WHERE parsed IS NULL AND NOT list_contains(markers, delivered)
)
SELECT record_id, column_name, delivered,
    CASE WHEN digits[1:4] <> '0000' THEN try_strptime(digits, '%Y%m%d')::DATE END AS repaired
FROM unreadable
