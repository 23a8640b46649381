SELECT f.load_date, count(*) AS rows_read,
    count(*) FILTER (reason LIKE 'missing%') AS missing_mandatory,
    count(*) FILTER (reason = 'id_too_long') AS id_too_long,
    count(*) FILTER (reason = 'bad_open_date') AS bad_open_date,
    count(code) AS routed, count(v.record_id) - count(code) AS unrouted,
    count(v.record_id) AS staged,
    count(DISTINCT v.customer_id) FILTER (v.last_consulted_date IS NOT NULL AND v.country IS NOT NULL)
        AS customers_upserted
FROM feed_records f
LEFT JOIN ({{quality/quarantine_rejected_rows}}) r ON r.record_id = f.record_id
LEFT JOIN ({{operators/valid_records}}) v ON v.record_id = f.record_id
LEFT JOIN country_map ON code = trim(v.country, {{functions/white_space}})
GROUP BY f.load_date
