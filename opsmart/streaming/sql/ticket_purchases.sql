WITH RECURSIVE calls AS MATERIALIZED (
    SELECT
        person_id,
        amount,
        abs(amount) < 1000000
        AND seat IS NOT NULL
        AND (seat_class IS NULL OR seat_class IN ('First', 'Second', 'Third'))
        AND (flight_id IS NULL OR flight_id IN (SELECT flight_id FROM flights)) AS sound,
        row_number() OVER (PARTITION BY person_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'buy_ticket')
),
ledger (person_id, turn, paid, funds) AS (
    SELECT person_id, 0::BIGINT, NULL::DECIMAL(19, 2), balance FROM people WHERE kind = 'customer'
    UNION ALL
    SELECT
        calls.person_id,
        calls.turn,
        if(sound AND funds >= amount, amount, NULL),
        if(sound AND funds >= amount, funds - amount, funds)::DECIMAL(19, 2)
    FROM ledger
    JOIN calls ON calls.person_id = ledger.person_id AND calls.turn = ledger.turn + 1
)
SELECT
    person_id AS customer_id,
    count(paid) AS accepted,
    count(*) - count(paid) AS rejected,
    coalesce(sum(paid), 0)::DECIMAL(38, 2) AS spent,
    last(funds ORDER BY turn) AS balance
FROM ledger
WHERE turn > 0
GROUP BY person_id
