WITH cells AS (
    SELECT 'staging' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'current_country', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_current_country)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), rules (table_name, column_name, rule, width) AS (
    VALUES ('staging', 'id', 'unique', NULL), ('staging', 'id', 'not_null', NULL),
        ('staging', 'customer_name', 'not_null', NULL), ('staging', 'customer_name', 'width', 255),
        ('staging', 'customer_id', 'not_null', NULL), ('staging', 'customer_id', 'width', 18),
        ('staging', 'open_date', 'not_null', NULL), ('staging', 'vaccination_id', 'width', 5),
        ('staging', 'dr_name', 'width', 255), ('staging', 'state', 'width', 5),
        ('staging', 'country', 'width', 5), ('staging', 'is_active', 'width', 1),
        ('current_country', 'customer_id', 'unique', NULL),
        ('current_country', 'customer_id', 'not_null', NULL),
        ('current_country', 'customer_id', 'width', 18),
        ('current_country', 'customer_name', 'width', 255),
        ('current_country', 'country', 'width', 5)
)
SELECT table_name, column_name, rule,
    CASE rule
        WHEN 'unique' THEN count(cell) - count(DISTINCT cell)
        WHEN 'not_null' THEN count(cells.column_name) - count(cell)
        ELSE count(*) FILTER (length(rtrim(cell, ' ')) > width)
    END AS violations
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
