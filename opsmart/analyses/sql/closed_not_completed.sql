SELECT report_id, status_id, close_date
FROM issue_reports
WHERE close_date IS NOT NULL
    AND status_id NOT IN (SELECT lookup_id FROM lookups WHERE kind = 'status' AND name = 'completed')
