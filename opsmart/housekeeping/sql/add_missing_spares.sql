SELECT
    (SELECT coalesce(max(asset_id), 0) FROM assets) + row_number() OVER (ORDER BY serial_number) AS spare_id,
    serial_number,
    0 AS stock_qty
FROM (SELECT DISTINCT unnest(order_lines).serial_number AS serial_number FROM repair_orders)
ANTI JOIN assets ON code = serial_number
WHERE serial_number IS NOT NULL
