SELECT report_id, (coalesce(close_date::DATE, DATE '2017-04-24') - open_date::DATE)::INTEGER AS days_open
FROM issue_reports
