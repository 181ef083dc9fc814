SELECT person_id AS customer_id, * EXCLUDE (person_id, kind, department_id) FROM people WHERE kind = 'customer'
