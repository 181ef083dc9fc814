SELECT
    employee_id,
    concat(first_name, ' ', last_name) AS name,
    concat(count(*) FILTER (year(close_date) = 2016), '/', count(*) FILTER (year(open_date) = 2016))
        AS closed_open_reports
FROM issue_reports
JOIN people ON person_id = employee_id AND kind = 'employee'
GROUP BY 1, 2
HAVING closed_open_reports <> '0/0'
ORDER BY name, employee_id
