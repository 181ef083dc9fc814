SELECT feedback_id, product_id, concat(first_name, ' ', last_name) AS customer_name, description
FROM (SELECT DISTINCT * FROM feedbacks)
JOIN people ON person_id = customer_id AND kind = 'customer'
QUALIFY count(*) OVER (PARTITION BY customer_id) >= 3
ORDER BY product_id NULLS FIRST, customer_name, feedback_id
