SELECT load_date, high_water_mark, count(*) FILTER (processed) AS processed_rows,
    count(*) FILTER (NOT processed AND id > high_water_mark) AS pending_rows,
    count(*) FILTER (NOT processed AND id <= high_water_mark) AS stranded_rows,
    min(id) FILTER (NOT processed) AS first_unprocessed_id
FROM (SELECT *, ({{tables/high_water_mark}}) AS high_water_mark FROM staging_rows)
GROUP BY load_date, high_water_mark
