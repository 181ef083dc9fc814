SELECT count(*) AS spares, coalesce(sum(price * stock_qty), 0)::DECIMAL(38, 2) AS worth
FROM assets
WHERE kind = 'spare' AND stock_qty > 0
