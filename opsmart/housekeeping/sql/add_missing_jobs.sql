SELECT job_id, 'Pending' AS status, min(issue_date) AS issue_date, NULL::BIGINT AS mechanic_id
FROM repair_orders
ANTI JOIN repair_jobs USING (job_id)
WHERE job_id IS NOT NULL
GROUP BY job_id
