SELECT DISTINCT
    customer_id,
    concat(first_name, ' ', last_name) AS full_name,
    (2016 - year(birth_date))::INTEGER AS age
FROM tickets
JOIN flights USING (flight_id)
JOIN people ON person_id = customer_id AND kind = 'customer'
WHERE status = 'Departing'
ORDER BY 3 NULLS FIRST, customer_id
