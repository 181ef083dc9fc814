WITH customers AS (
    SELECT person_id AS customer_id, first_name, last_name, email FROM people WHERE kind = 'customer'
)
FROM customers
UNION ALL BY NAME
SELECT DISTINCT customer_id, 'person-' || customer_id || '@unknown.invalid' AS email
FROM tickets
ANTI JOIN people ON person_id = customer_id
WHERE customer_id IS NOT NULL
