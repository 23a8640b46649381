WITH winners AS (
    SELECT w.*
    FROM ({{operators/unprocessed_winners}}) w
    LEFT JOIN stored_current_country s USING (customer_id)
    WHERE s.last_consulted_date IS NULL OR s.last_consulted_date <= w.last_consulted_date
)
FROM winners
UNION ALL
FROM stored_current_country ANTI JOIN winners USING (customer_id)
