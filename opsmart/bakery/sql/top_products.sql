SELECT
    product.name,
    product.description,
    (((sum(rate) * 1000000)::BIGINT // count(rate)) * 0.000001)::DECIMAL(18, 6) AS average_rate,
    count(rate) AS feedbacks_amount
FROM (SELECT DISTINCT * FROM feedbacks) feedback
JOIN assets product ON product.asset_id = feedback.product_id AND product.kind = 'product'
GROUP BY product.name, product.description
ORDER BY average_rate DESC NULLS LAST, feedbacks_amount DESC, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10
