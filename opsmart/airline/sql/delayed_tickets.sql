SELECT DISTINCT
    ticket_id,
    customer_id,
    concat(first_name, ' ', last_name) AS full_name,
    price AS ticket_price,
    name AS destination
FROM tickets
JOIN flights USING (flight_id)
JOIN lookups ON lookup_id = destination_airport_id AND lookups.kind = 'airport'
JOIN people ON person_id = customer_id AND people.kind = 'customer'
WHERE status = 'Delayed'
ORDER BY ticket_price DESC, customer_id, ticket_id
LIMIT 3
