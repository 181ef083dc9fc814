SELECT
    person_id AS customer_id,
    username,
    list_position(string_split('0123456789', ''), username[1]) - 1 AS first_digit,
    list_position(string_split('0123456789', ''), username[-1]) - 1 AS last_digit
FROM people
WHERE kind = 'customer' AND coalesce(first_digit, last_digit) IS NOT NULL
