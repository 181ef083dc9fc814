SELECT
    asset_id AS spare_id,
    stock_qty,
    if(stock_qty > 20, price::DECIMAL(28, 2) * 0.85, price)::DECIMAL(15, 2) AS price
FROM assets
WHERE kind = 'spare'
