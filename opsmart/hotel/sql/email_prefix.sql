SELECT
    person_id AS account_id,
    first_name,
    last_name,
    strftime(birth_date, '%m-%d-%Y') AS birth_date,
    name AS hometown,
    email
FROM people
JOIN lookups ON lookup_id = town_id AND lookups.kind = 'town'
WHERE people.kind = 'customer' AND email[1] IN ('e', 'E')
ORDER BY hometown DESC NULLS LAST, account_id
