WITH countries AS (
    SELECT lookup_id AS id, if(lookup_id = min(lookup_id) OVER (PARTITION BY name), 'loaded', 'unique') AS outcome
    FROM lookups
    WHERE kind = 'country'
),
distributors AS (
    SELECT
        lookup_id AS id,
        CASE
            WHEN orphan THEN 'foreign_key'
            WHEN lookup_id > min(lookup_id) OVER (PARTITION BY name, orphan) THEN 'unique'
            ELSE 'loaded'
        END AS outcome
    FROM (
        SELECT
            *,
            parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM countries WHERE outcome = 'loaded')
                AS orphan
        FROM lookups
        WHERE kind = 'distributor'
    )
),
supplies AS (
    SELECT
        asset_id AS id,
        code,
        if(supplier_id IS NULL OR parent.outcome = 'loaded', 'loaded', 'foreign_key') AS outcome
    FROM assets
    LEFT JOIN distributors parent ON parent.id = supplier_id
    WHERE kind = 'ingredient'
),
products AS (
    SELECT
        asset_id AS id,
        ingredients,
        CASE
            WHEN price < 0 THEN 'check'
            WHEN asset_id > min(asset_id) OVER (PARTITION BY name, coalesce(price, 0) < 0) THEN 'unique'
            ELSE 'loaded'
        END AS outcome
    FROM assets
    WHERE kind = 'product'
),
links AS (
    SELECT entries.id, count(DISTINCT supplies.id) AS loaded
    FROM (SELECT id, unnest(ingredients) AS code FROM products) entries
    JOIN supplies ON supplies.code = entries.code AND supplies.outcome = 'loaded'
    GROUP BY entries.id
),
customers AS (
    SELECT
        person_id AS id,
        CASE
            WHEN age < 0 OR gender NOT IN ('M', 'F') THEN 'check'
            WHEN country_id IS NULL OR parent.outcome = 'loaded' THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM people
    LEFT JOIN countries parent ON parent.id = country_id
    WHERE kind = 'customer'
),
given AS (
    SELECT DISTINCT
        feedback_id AS id,
        CASE
            WHEN rate NOT BETWEEN 0 AND 10 THEN 'check'
            WHEN (product_id IS NULL OR products.outcome = 'loaded')
                AND (customer_id IS NULL OR customers.outcome = 'loaded') THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM feedbacks
    LEFT JOIN products ON products.id = product_id
    LEFT JOIN customers ON customers.id = customer_id
)
SELECT
    'product' AS entity,
    id AS row_id,
    outcome,
    if(outcome = 'loaded', coalesce(loaded, 0), NULL) AS links_loaded
FROM products LEFT JOIN links USING (id)
UNION ALL SELECT 'country', id, outcome, NULL FROM countries
UNION ALL SELECT 'distributor', id, outcome, NULL FROM distributors
UNION ALL SELECT 'ingredient', id, outcome, NULL FROM supplies
UNION ALL SELECT 'customer', id, outcome, NULL FROM customers
UNION ALL SELECT 'feedback', id, outcome, NULL FROM given
