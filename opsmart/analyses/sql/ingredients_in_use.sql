SELECT asset_id AS ingredient_id, name AS ingredient_name
FROM assets
WHERE kind = 'ingredient' AND code IN (SELECT unnest(ingredients) FROM assets WHERE kind = 'product')
