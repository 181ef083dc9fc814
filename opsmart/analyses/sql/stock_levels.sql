SELECT
    asset_id AS spare_id,
    stock_qty,
    CASE
        WHEN stock_qty IS NULL THEN 'unknown'
        WHEN stock_qty > 5 THEN 'ample'
        WHEN stock_qty > 0 THEN 'low'
        WHEN stock_qty = 0 THEN 'out'
        ELSE 'oversold'
    END AS level
FROM assets
WHERE kind = 'spare'
