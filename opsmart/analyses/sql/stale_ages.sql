SELECT person_id AS customer_id, age, (2017 - year(birth_date))::INTEGER AS calendar_age
FROM people
WHERE kind = 'customer' AND abs(age - calendar_age) > 1
