SELECT line_id, file_id, field_count, shape,
    CASE WHEN COLUMNS(* EXCLUDE (line_id, file_id, field_count, shape))
            NOT IN ({{functions/missing_markers}})
        THEN COLUMNS(* EXCLUDE (line_id, file_id, field_count, shape)) END
FROM ({{operators/text_lines}})
