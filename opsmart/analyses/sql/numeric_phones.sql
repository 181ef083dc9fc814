SELECT person_id AS customer_id, phone, try_cast(regexp_extract(phone, '^-?[0-9]+$') AS BIGINT) AS phone_number
FROM people
WHERE kind = 'customer'
