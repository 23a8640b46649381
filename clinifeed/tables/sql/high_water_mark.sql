SELECT coalesce(max(id), 0) AS high_water_mark FROM staging_rows WHERE processed
