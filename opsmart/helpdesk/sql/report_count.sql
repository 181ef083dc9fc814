SELECT DISTINCT
    seq,
    (SELECT count(*) FROM issue_reports issue WHERE employee_id = person_id AND issue.status_id = requests.status_id)
        AS reports
FROM requests
WHERE kind = 'count_reports'
