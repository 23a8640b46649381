WITH winners AS ({{operators/unprocessed_winners}})
FROM winners
UNION ALL
FROM stored_current_country ANTI JOIN winners USING (customer_id)
