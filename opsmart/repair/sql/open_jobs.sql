SELECT
    job_id,
    concat(first_name, ' ', last_name) AS client,
    (DATE '2017-04-24' - issue_date)::INTEGER AS days_going,
    status
FROM repair_jobs
JOIN people ON person_id = client_id AND kind = 'customer'
WHERE status <> 'Finished'
ORDER BY days_going DESC NULLS LAST, client_id, job_id
