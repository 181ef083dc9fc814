WITH ratings AS (
    SELECT
        product_id,
        count(rate) AS rates,
        ((sum(rate) * 200)::BIGINT + sign(sum(rate)) * count(rate)) // (2 * count(rate)) AS hundredths
    FROM (SELECT DISTINCT * FROM feedbacks)
    WHERE product_id IN (SELECT asset_id FROM assets WHERE kind = 'product')
    GROUP BY product_id
)
SELECT
    product_id,
    rates,
    (hundredths * 0.01)::DECIMAL(10, 2) AS rating,
    CASE
        WHEN hundredths IS NULL THEN 'No rating'
        WHEN hundredths BETWEEN 0 AND 499 THEN 'Poor'
        WHEN hundredths BETWEEN 500 AND 799 THEN 'Average'
        WHEN hundredths BETWEEN 800 AND 1000 THEN 'Good'
    END AS label
FROM ratings
