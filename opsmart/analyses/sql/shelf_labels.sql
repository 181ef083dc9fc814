SELECT asset_id AS product_id, left(name, 25) AS name, price::VARCHAR AS price FROM assets WHERE kind = 'product'
