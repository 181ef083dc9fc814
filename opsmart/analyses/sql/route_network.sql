SELECT airline_id, origin_airport_id, destination_airport_id
FROM flights
WHERE airline_id IS NOT NULL AND origin_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL
GROUP BY ALL
