SELECT person_id AS customer_id, card_validity, DATE '2017-04-24' AS checked_on
FROM people
WHERE kind = 'customer' AND card_validity < checked_on
