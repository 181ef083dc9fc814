WITH deliveries AS (
    SELECT DISTINCT seq, order_id
    FROM requests
    WHERE kind = 'update_order' AND NOT old_row.delivered AND new_row.delivered
),
arrived AS (
    SELECT unnest(order_lines, recursive := true) FROM deliveries JOIN repair_orders USING (order_id)
)
SELECT
    asset_id AS spare_id,
    coalesce(sum(quantity), 0)::BIGINT AS received,
    assets.stock_qty + received AS stock_qty
FROM assets
LEFT JOIN arrived ON serial_number = code
WHERE kind = 'spare'
GROUP BY asset_id, assets.stock_qty
