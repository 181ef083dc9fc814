SELECT
    person_id AS customer_id,
    concat(first_name, ' ', last_name) AS customer_name,
    phone AS phone_number,
    gender
FROM people
WHERE kind = 'customer' AND person_id NOT IN (SELECT feedbacks.customer_id FROM feedbacks)
ORDER BY person_id
