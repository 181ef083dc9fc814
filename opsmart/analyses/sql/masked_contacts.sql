SELECT person_id AS customer_id, concat(first_name[1], last_name[1]) AS initials, right(phone, 4) AS phone_ending
FROM people
WHERE kind = 'customer'
