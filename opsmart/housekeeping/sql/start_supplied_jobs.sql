SELECT
    job_id,
    if(status = 'Pending' AND job_id IN (SELECT job_id FROM repair_orders WHERE delivered), 'In Progress', status)
        AS status
FROM repair_jobs
