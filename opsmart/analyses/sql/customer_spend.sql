WITH sold AS (SELECT DISTINCT * FROM tickets)
SELECT
    person_id AS customer_id,
    (SELECT coalesce(sum(price), 0) FROM sold WHERE sold.customer_id = person_id)::DECIMAL(38, 2) AS fares,
    (SELECT coalesce(sum(bill), 0) FROM rentals WHERE client_id = person_id)::DECIMAL(38, 2) AS bills
FROM people
WHERE kind = 'customer'
