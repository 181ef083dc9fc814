SELECT status, stage, count(job_id) AS jobs
FROM (VALUES (1, 'Pending'), (2, 'In Progress'), (3, 'Finished')) stages (stage, status)
LEFT JOIN repair_jobs USING (status)
GROUP BY ALL
ORDER BY stage
