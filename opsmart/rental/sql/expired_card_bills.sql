SELECT rental_id, concat(first_name, ' ', last_name) AS client_name, email, bill, place.name AS town
FROM rentals
JOIN people ON person_id = client_id AND people.kind = 'customer' AND card_validity < collection_date
JOIN lookups place ON place.lookup_id = rentals.town_id AND place.kind = 'town'
WHERE bill IS NOT NULL
QUALIFY dense_rank() OVER (PARTITION BY place.name ORDER BY bill DESC) <= 2
ORDER BY town NULLS FIRST, bill, client_id, rental_id
