SELECT feedback_id, product_id, rate, description, customer_id, age, gender
FROM (SELECT DISTINCT * FROM feedbacks)
JOIN people ON person_id = customer_id AND kind = 'customer'
WHERE rate < 5
ORDER BY product_id DESC NULLS LAST, rate, feedback_id
