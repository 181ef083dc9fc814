SELECT flight_id, departure_time, arrival_time, leaves.name AS origin, lands.name AS destination
FROM flights
JOIN lookups leaves ON leaves.lookup_id = origin_airport_id AND leaves.kind = 'airport'
JOIN lookups lands ON lands.lookup_id = destination_airport_id AND lands.kind = 'airport'
WHERE status = 'Departing'
QUALIFY row_number() OVER (ORDER BY departure_time DESC, flight_id) <= 5
ORDER BY departure_time, flight_id
