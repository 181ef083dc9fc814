WITH airports AS (
    SELECT lookup_id FROM lookups WHERE kind = 'airport'
),
vetted AS (
    SELECT
        flight_id,
        CASE
            WHEN status NOT IN ('Departing', 'Delayed', 'Arrived', 'Cancelled') THEN 'check'
            WHEN (origin_airport_id IS NULL OR origin_airport_id IN (FROM airports))
                AND (destination_airport_id IS NULL OR destination_airport_id IN (FROM airports))
                AND (airline_id IS NULL OR airline_id IN (SELECT lookup_id FROM lookups WHERE kind = 'airline'))
                THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM flights
)
SELECT 'flight' AS entity, flight_id AS row_id, 1::BIGINT AS copies, outcome FROM vetted
UNION ALL
SELECT
    'ticket',
    ticket_id,
    copies,
    CASE
        WHEN seat_class NOT IN ('First', 'Second', 'Third') THEN 'check'
        WHEN (flight_id IS NULL OR vetted.outcome = 'loaded')
            AND (customer_id IS NULL OR customer_id IN (SELECT person_id FROM people WHERE kind = 'customer'))
            THEN 'loaded'
        ELSE 'foreign_key'
    END
FROM (SELECT *, count(*) AS copies FROM tickets GROUP BY ALL)
LEFT JOIN vetted USING (flight_id)
