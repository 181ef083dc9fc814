WITH entries (source, key_id, key_code) AS (
    SELECT 'feedbacks', feedback_id, NULL::VARCHAR FROM feedbacks
    UNION ALL SELECT 'tickets', ticket_id, NULL FROM tickets
    UNION ALL SELECT 'ingredients', asset_id, unnest(ingredients) FROM assets WHERE kind = 'product'
    UNION ALL SELECT 'spares_needed', job_id, unnest(spares_needed).serial_number FROM repair_jobs
    UNION ALL SELECT 'order_lines', order_id, unnest(order_lines).serial_number FROM repair_orders
    UNION ALL SELECT 'guests', trip_id, unnest(guests).email FROM trips
)
SELECT source, key_id, key_code, count(*) AS n
FROM entries
GROUP BY source, key_id, key_code
HAVING n > 1 OR (key_code IS NULL AND source NOT IN ('feedbacks', 'tickets'))
