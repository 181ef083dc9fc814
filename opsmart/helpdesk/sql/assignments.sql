SELECT report_id, first_name, last_name, description, strftime(issue.open_date, '%Y-%m-%d') AS open_date
FROM issue_reports issue
JOIN people ON person_id = employee_id AND kind = 'employee'
ORDER BY employee_id, issue.open_date, report_id
