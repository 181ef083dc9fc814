SELECT category_id, count(*) AS opened, count(employee_id) AS assigned, count(close_date) AS closed
FROM issue_reports
GROUP BY ALL
