SELECT lookup_id AS airline_id, name AS airline_name, nationality, rating
FROM lookups
SEMI JOIN flights ON flights.airline_id = lookup_id
WHERE kind = 'airline'
ORDER BY rating DESC NULLS LAST, lookup_id
LIMIT 5
