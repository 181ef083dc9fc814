SELECT
    person_id AS account_id,
    left(concat_ws(' ', coalesce(first_name, ''), middle_name, coalesce(last_name, '')), 90) AS full_name,
    year(birth_date)::INTEGER AS birth_year
FROM people
WHERE kind = 'customer' AND birth_year >= 1992
ORDER BY birth_year DESC, full_name, account_id
