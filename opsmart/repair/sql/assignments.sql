SELECT person_id AS mechanic_id, job_id, concat(first_name, ' ', last_name) AS mechanic, status, issue_date
FROM people
LEFT JOIN repair_jobs ON repair_jobs.mechanic_id = person_id
WHERE kind = 'mechanic'
ORDER BY person_id, issue_date NULLS FIRST, job_id
