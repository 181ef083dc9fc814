SELECT report_id, category_id, close_date FROM issue_reports WHERE employee_id IS NULL AND close_date IS NOT NULL
