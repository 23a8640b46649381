SELECT customer_id, count(*) AS row_count, count(DISTINCT name) AS name_count,
    count(DISTINCT dob) AS dob_count, count(DISTINCT open_date) AS open_date_count,
    min(dob) AS earliest_dob, max(dob) AS latest_dob
FROM ({{identity/named_rows}})
GROUP BY customer_id HAVING name_count > 1 OR dob_count > 1 OR open_date_count > 1
