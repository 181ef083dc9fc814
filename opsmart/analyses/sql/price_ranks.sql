SELECT
    asset_id AS product_id,
    price,
    dense_rank() OVER (ORDER BY price) AS cheapest_rank,
    dense_rank() OVER (ORDER BY price DESC) AS dearest_rank
FROM assets
WHERE kind = 'product' AND price IS NOT NULL
