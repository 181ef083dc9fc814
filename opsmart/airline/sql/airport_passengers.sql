SELECT lookup_id AS airport_id, name AS airport_name, count(*) AS passengers
FROM (SELECT DISTINCT * FROM tickets)
JOIN flights USING (flight_id)
JOIN lookups ON lookup_id = origin_airport_id AND kind = 'airport'
WHERE status = 'Departing'
GROUP BY ALL
