SELECT category_id, employee_id, count(*) AS issues
FROM issue_reports
WHERE employee_id IN (SELECT person_id FROM people WHERE kind = 'employee')
    AND category_id IN (SELECT lookup_id FROM lookups WHERE kind = 'category')
GROUP BY category_id, employee_id
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY issues DESC, employee_id) = 1
