WITH balances AS (
    SELECT job_id, unnest(spares_needed, recursive := true), 1 AS side FROM repair_jobs WHERE status <> 'Finished'
    UNION ALL
    SELECT job_id, unnest(order_lines, recursive := true), -1 FROM repair_orders
)
SELECT
    (SELECT coalesce(max(order_id), 0) FROM repair_orders) + dense_rank() OVER (ORDER BY job_id) AS order_id,
    job_id,
    serial_number,
    sum(side * balances.quantity)::BIGINT AS quantity
FROM balances
SEMI JOIN assets ON code = serial_number AND kind = 'spare'
ANTI JOIN (SELECT job_id FROM repair_orders WHERE issue_date IS NULL) USING (job_id)
GROUP BY job_id, serial_number
HAVING sum(side * balances.quantity) > 0 AND count(balances.quantity) FILTER (side = 1) > 0
