SELECT report_id, category_id, description
FROM issue_reports
WHERE close_date IS NULL
ORDER BY open_date, report_id
