WITH entries AS (
    SELECT asset_id AS product_id, name, unnest(ingredients) AS code FROM assets WHERE kind = 'product'
),
origins AS (
    SELECT
        product_id,
        entries.name AS product_name,
        distributor.name AS distributor_name,
        country.name AS distributor_country
    FROM entries
    LEFT JOIN assets ingredient ON ingredient.code = entries.code AND ingredient.kind = 'ingredient'
    LEFT JOIN lookups distributor
        ON distributor.lookup_id = ingredient.supplier_id AND distributor.kind = 'distributor'
    LEFT JOIN lookups country ON country.lookup_id = distributor.parent_id AND country.kind = 'country'
    QUALIFY count(DISTINCT distributor.lookup_id) OVER (PARTITION BY product_id) = 1
),
means AS (
    SELECT
        product_id,
        (((sum(rate) * 1000000)::BIGINT // count(rate)) * 0.000001)::DECIMAL(18, 6) AS product_average_rate
    FROM (SELECT DISTINCT * FROM feedbacks)
    GROUP BY product_id
)
SELECT DISTINCT product_id, product_name, product_average_rate, distributor_name, distributor_country
FROM origins
LEFT JOIN means USING (product_id)
ORDER BY product_id, distributor_name NULLS FIRST, distributor_country NULLS FIRST
