SELECT DISTINCT * EXCLUDE (record_id, load_date, record_type) FROM ({{operators/valid_records}})
