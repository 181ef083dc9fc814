SELECT person_id AS customer_id, concat(first_name, ' ', last_name) AS full_name, email
FROM people
WHERE kind = 'customer'
    AND person_id IN (SELECT tickets.customer_id FROM tickets GROUP BY 1 HAVING count(DISTINCT ticket_id) >= 10)
