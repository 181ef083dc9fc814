WITH texts (table_name, row_id, column_name, content, width) AS (
    SELECT 'people', person_id, 'first_name', first_name, 25 FROM people
    UNION SELECT 'people', person_id, 'middle_name', middle_name, 20 FROM people
    UNION SELECT 'people', person_id, 'last_name', last_name, 25 FROM people
    UNION SELECT 'people', person_id, 'phone', phone, 10 FROM people
    UNION SELECT 'assets', asset_id, 'name', name, 25 FROM assets WHERE kind = 'product'
    UNION SELECT 'assets', asset_id, 'description', description, 250 FROM assets WHERE kind = 'product'
    UNION SELECT 'assets', asset_id, 'price', split_part(abs(price)::VARCHAR, '.', 1), 6 FROM assets
        WHERE kind = 'spare'
    UNION SELECT 'feedbacks', feedback_id, 'description', description, 255 FROM feedbacks
    UNION SELECT 'repair_jobs', job_id, 'status', status, 11 FROM repair_jobs
    UNION SELECT 'issue_reports', report_id, 'description', description, 200 FROM issue_reports
    UNION SELECT 'tickets', ticket_id, 'seat', seat, 5 FROM tickets
)
SELECT table_name, row_id, column_name, length(content)::INTEGER AS size FROM texts WHERE size > width
