SELECT person_id AS customer_id, first_name, age, phone AS phone_number
FROM people customer
JOIN lookups country ON country.lookup_id = customer.country_id AND country.kind = 'country'
WHERE customer.kind = 'customer'
    AND (
        (age >= 21 AND contains(lower(first_name), 'an'))
        OR (ends_with(phone, '38') AND country.name <> 'Greece')
    )
ORDER BY first_name NULLS FIRST, age DESC NULLS LAST, customer_id
