SELECT job_id, status, finish_date
FROM repair_jobs
WHERE status IN ('Pending', 'In Progress', 'Finished') AND (status = 'Finished') = (finish_date IS NULL)
