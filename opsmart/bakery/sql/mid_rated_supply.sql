WITH entries AS (
    SELECT asset_id AS product_id, name, unnest(ingredients) AS code FROM assets WHERE kind = 'product'
)
SELECT
    distributor.name AS distributor_name,
    ingredient.name AS ingredient_name,
    entries.name AS product_name,
    (((sum(rate) * 1000000)::BIGINT // count(rate)) * 0.000001)::DECIMAL(18, 6) AS average_rate
FROM entries
JOIN (SELECT DISTINCT * FROM feedbacks) USING (product_id)
JOIN assets ingredient ON ingredient.code = entries.code AND ingredient.kind = 'ingredient'
JOIN lookups distributor ON distributor.lookup_id = ingredient.supplier_id AND distributor.kind = 'distributor'
GROUP BY 1, 2, 3
HAVING average_rate BETWEEN 5 AND 8
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
