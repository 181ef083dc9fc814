SELECT mechanic_id, model_id, count(*) AS jobs
FROM repair_jobs
WHERE mechanic_id IS NOT NULL AND model_id IS NOT NULL
GROUP BY mechanic_id, model_id
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY mechanic_id)
