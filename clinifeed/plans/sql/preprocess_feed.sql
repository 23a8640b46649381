WITH feed_records AS (
    FROM ({{operators/text_lines}}) QUALIFY NOT bool_or(shape = 'long') OVER (PARTITION BY file_id)
)
SELECT * EXCLUDE (field_count, shape, record_type) FROM ({{operators/valid_records}})
