SELECT order_id, job.job_id, placed.issue_date AS order_date, job.issue_date, finish_date
FROM repair_orders placed
JOIN repair_jobs job
    ON job.job_id = placed.job_id AND (placed.issue_date < job.issue_date OR placed.issue_date > finish_date)
