SELECT concat(first_name, ' ', last_name) AS name, count(report_id) AS users_number
FROM people
LEFT JOIN issue_reports ON employee_id = person_id
WHERE kind = 'employee'
GROUP BY first_name, last_name
ORDER BY users_number DESC, name
