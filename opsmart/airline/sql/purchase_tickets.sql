WITH RECURSIVE calls AS MATERIALIZED (
    SELECT
        seq,
        person_id,
        amount,
        abs(amount) < 1000000
        AND seat IS NOT NULL
        AND (seat_class IS NULL OR seat_class IN ('First', 'Second', 'Third'))
        AND (flight_id IS NULL OR flight_id IN (SELECT flight_id FROM flights)) AS sound,
        row_number() OVER (PARTITION BY person_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'buy_ticket')
),
ledger (person_id, turn, paid, balance) AS (
    SELECT person_id, 0::BIGINT, false, balance FROM people WHERE kind = 'customer'
    UNION ALL
    SELECT
        calls.person_id,
        calls.turn,
        coalesce(sound AND balance >= amount, false),
        if(sound AND balance >= amount, balance - amount, balance)::DECIMAL(19, 2)
    FROM ledger
    JOIN calls ON calls.person_id = ledger.person_id AND calls.turn = ledger.turn + 1
)
SELECT
    seq,
    CASE
        WHEN paid THEN 'accepted'
        WHEN balance IS NULL OR balance < amount THEN 'Insufficient bank account balance for ticket purchase.'
        ELSE 'invalid'
    END AS outcome,
    CASE WHEN paid THEN
        (SELECT coalesce(max(ticket_id), 0) FROM tickets) + row_number() OVER (PARTITION BY paid ORDER BY seq)
    END AS ticket_id,
    balance
FROM calls
LEFT JOIN ledger USING (person_id, turn)
