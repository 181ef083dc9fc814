WITH sold AS (SELECT DISTINCT * FROM tickets)
SELECT
    flight_id,
    status,
    (SELECT coalesce(sum(price), 0) FROM sold WHERE sold.flight_id = flights.flight_id)::DECIMAL(38, 2) AS takings
FROM flights
