WITH new_flights AS (
    {load_flights}
),
sent AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM imports
    WHERE kind = 'insert_ticket'
),
converted AS (
    SELECT
        *,
        try_cast(regexp_extract(doc ->> 'ticket_id', '^-?[0-9]+$') AS BIGINT) AS ticket_id,
        try_cast(regexp_extract(doc ->> 'price', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(8, 2)) AS price,
        doc ->> 'seat_class' AS seat_class,
        doc ->> 'seat' AS seat,
        try_cast(regexp_extract(doc ->> 'customer_id', '^-?[0-9]+$') AS BIGINT) AS customer_id,
        try_cast(regexp_extract(doc ->> 'flight_id', '^-?[0-9]+$') AS BIGINT) AS flight_id
    FROM sent
),
known_flights AS (
    SELECT flight_id FROM flights UNION SELECT flight_id FROM new_flights WHERE outcome = 'accepted'
),
checked AS (
    SELECT
        * EXCLUDE (doc),
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN ((doc ->> 'ticket_id') IS NOT NULL AND ticket_id IS NULL)
                OR ((doc ->> 'price') IS NOT NULL AND price IS NULL)
                OR ((doc ->> 'customer_id') IS NOT NULL AND customer_id IS NULL)
                OR ((doc ->> 'flight_id') IS NOT NULL AND flight_id IS NULL)
                OR length(seat_class) > 6 OR length(seat) > 5 THEN 'type'
            WHEN ticket_id IS NULL OR price IS NULL OR seat IS NULL THEN 'not_null'
            WHEN seat_class NOT IN ('First', 'Second', 'Third') THEN 'check'
            WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT person_id FROM people WHERE kind = 'customer')
                OR flight_id IS NOT NULL AND flight_id NOT IN (FROM known_flights) THEN 'foreign_key'
            WHEN ticket_id IN (SELECT ticket_id FROM tickets) THEN 'primary_key'
        END AS fault
    FROM converted
),
loaded AS (
    SELECT * EXCLUDE (fault) FROM checked WHERE fault IS NULL QUALIFY seq = min(seq) OVER (PARTITION BY ticket_id)
)
SELECT seq, coalesce(fault, if(loaded.ticket_id IS NULL, 'primary_key', 'accepted')) AS outcome, loaded.* EXCLUDE (seq)
FROM checked
LEFT JOIN loaded USING (seq)
