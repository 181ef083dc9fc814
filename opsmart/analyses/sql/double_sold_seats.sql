SELECT flight_id, seat, count(DISTINCT ticket_id) AS sold
FROM tickets
WHERE flight_id IS NOT NULL
GROUP BY ALL
HAVING sold > 1
