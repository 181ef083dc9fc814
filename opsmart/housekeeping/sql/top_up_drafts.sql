WITH lines AS (
    SELECT order_id, job_id, unnest(order_lines, recursive := true) FROM repair_orders
),
needs AS (
    SELECT job_id, serial_number, sum(quantity) AS needed
    FROM (SELECT job_id, unnest(spares_needed, recursive := true) FROM repair_jobs WHERE status <> 'Finished')
    SEMI JOIN assets ON code = serial_number AND kind = 'spare'
    GROUP BY ALL
),
additions AS (
    SELECT order_id, serial_number, needed - coalesce(ordered, 0) AS quantity
    FROM needs
    JOIN (SELECT job_id, min(order_id) AS order_id FROM repair_orders WHERE issue_date IS NULL GROUP BY ALL)
        USING (job_id)
    LEFT JOIN (SELECT job_id, serial_number, sum(quantity) AS ordered FROM lines GROUP BY ALL)
        USING (job_id, serial_number)
    WHERE quantity > 0
)
SELECT order_id, serial_number, quantity::BIGINT AS quantity
FROM lines
ANTI JOIN additions USING (order_id, serial_number)
UNION ALL
SELECT order_id, serial_number, (additions.quantity + coalesce(sum(lines.quantity), 0))::BIGINT
FROM additions
LEFT JOIN lines USING (order_id, serial_number)
GROUP BY order_id, serial_number, additions.quantity
