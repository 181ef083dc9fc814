WITH calls AS (
    SELECT DISTINCT seq, sent_at, order_id
    FROM requests
    WHERE kind = 'update_order' AND NOT old_row.delivered AND new_row.delivered
)
SELECT
    asset_id AS spare_id,
    count(DISTINCT seq) AS deliveries,
    coalesce(sum(line.quantity), 0)::BIGINT AS received,
    assets.stock_qty + received AS stock_qty,
    max(sent_at) AS last_delivery
FROM calls
JOIN (SELECT order_id, unnest(order_lines) AS line FROM repair_orders) USING (order_id)
JOIN assets ON code = line.serial_number AND kind = 'spare'
GROUP BY asset_id, assets.stock_qty
