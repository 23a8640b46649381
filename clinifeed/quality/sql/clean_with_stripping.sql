WITH stripped AS (
    SELECT record_id,
        trim(COLUMNS(* EXCLUDE (record_id, load_date, record_type)), {{functions/white_space}})
    FROM feed_records
)
SELECT *, record_id NOT IN (SELECT record_id FROM ({{operators/valid_records}})) AS rescued
FROM (WITH feed_records AS (FROM stripped) FROM ({{operators/valid_records}}))
