SELECT * EXCLUDE (record_type) FROM ({{operators/valid_records}})
