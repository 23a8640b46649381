SELECT * EXCLUDE (processed) FROM staging_rows
WHERE NOT processed AND id > ({{tables/high_water_mark}})
