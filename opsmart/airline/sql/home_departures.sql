SELECT DISTINCT customer_id, concat(first_name, ' ', last_name) AS full_name, town.name AS home_town
FROM tickets
JOIN flights USING (flight_id)
JOIN lookups airport ON airport.lookup_id = origin_airport_id AND airport.kind = 'airport'
JOIN lookups town ON town.lookup_id = airport.parent_id AND town.kind = 'town'
JOIN people ON person_id = customer_id AND town_id = town.lookup_id AND people.kind = 'customer'
ORDER BY customer_id
