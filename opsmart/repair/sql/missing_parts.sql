SELECT
    asset_id AS spare_id,
    description,
    sum(need.quantity)::BIGINT AS required,
    stock_qty AS in_stock,
    coalesce(sum(line.quantity), 0)::BIGINT AS ordered
FROM (SELECT job_id, unnest(spares_needed) AS need FROM repair_jobs WHERE status <> 'Finished')
JOIN assets ON code = need.serial_number AND kind = 'spare'
LEFT JOIN repair_orders USING (job_id)
LEFT JOIN (SELECT order_id, unnest(order_lines) AS line FROM repair_orders) USING (order_id)
GROUP BY asset_id, description, stock_qty
HAVING required > stock_qty + ordered
ORDER BY spare_id
