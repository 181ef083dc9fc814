WITH asked AS (
    SELECT seq, min(product.asset_id) AS product_id
    FROM requests request
    LEFT JOIN assets product ON lower(product.name) = lower(request.name) AND product.kind = 'product'
    WHERE request.kind = 'get_rating'
    GROUP BY seq
),
ratings AS (
    SELECT
        product_id,
        ((sum(rate) * 200)::BIGINT + sign(sum(rate)) * count(rate)) // (2 * count(rate)) AS hundredths
    FROM (SELECT DISTINCT * FROM feedbacks)
    GROUP BY product_id
)
SELECT
    seq,
    product_id,
    CASE
        WHEN hundredths IS NULL THEN 'No rating'
        WHEN hundredths BETWEEN 0 AND 499 THEN 'Poor'
        WHEN hundredths BETWEEN 500 AND 799 THEN 'Average'
        WHEN hundredths BETWEEN 800 AND 1000 THEN 'Good'
    END AS label
FROM asked
LEFT JOIN ratings USING (product_id)
