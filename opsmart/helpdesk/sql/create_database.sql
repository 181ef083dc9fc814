WITH lists AS (
    SELECT kind, lookup_id AS id, if(name IS NULL, 'not_null', 'loaded') AS outcome
    FROM lookups
    WHERE kind IN ('status', 'department')
),
departments AS (
    SELECT id FROM lists WHERE kind = 'department' AND outcome = 'loaded'
),
categories AS (
    SELECT
        lookup_id AS id,
        CASE
            WHEN name IS NULL THEN 'not_null'
            WHEN parent_id IS NULL OR parent_id IN (FROM departments) THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM lookups
    WHERE kind = 'category'
),
persons AS (
    SELECT *, coalesce(age < 0 OR gender NOT IN ('M', 'F'), false) AS implausible FROM people
),
employees AS (
    SELECT
        person_id AS id,
        CASE
            WHEN department_id IS NULL THEN 'not_null'
            WHEN implausible THEN 'check'
            WHEN department_id IN (FROM departments) THEN 'loaded'
            ELSE 'foreign_key'
        END AS outcome
    FROM persons
    WHERE kind = 'employee'
),
users AS (
    SELECT
        person_id AS id,
        CASE
            WHEN username IS NULL THEN 'not_null'
            WHEN implausible THEN 'check'
            WHEN person_id > min(person_id) OVER (PARTITION BY username, implausible) THEN 'unique'
            ELSE 'loaded'
        END AS outcome
    FROM persons
    WHERE kind = 'customer'
)
SELECT
    'report' AS entity,
    report_id AS row_id,
    if(
        categories.outcome = 'loaded' AND lists.outcome = 'loaded' AND users.outcome = 'loaded'
        AND (employee_id IS NULL OR employees.outcome = 'loaded'),
        'loaded',
        'foreign_key'
    ) AS outcome
FROM issue_reports
LEFT JOIN categories ON categories.id = category_id
LEFT JOIN lists ON lists.id = status_id AND lists.kind = 'status'
LEFT JOIN users ON users.id = user_id
LEFT JOIN employees ON employees.id = employee_id
UNION ALL FROM lists
UNION ALL SELECT 'category', * FROM categories
UNION ALL SELECT 'employee', * FROM employees
UNION ALL SELECT 'customer', * FROM users
