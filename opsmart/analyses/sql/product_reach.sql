SELECT product_id, count(DISTINCT customer_id) AS customers
FROM feedbacks
WHERE product_id IS NOT NULL
GROUP BY ALL
