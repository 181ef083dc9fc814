WITH slowest AS (
    FROM repair_jobs
    WHERE finish_date - issue_date IS NOT NULL
    ORDER BY finish_date - issue_date DESC, job_id
    LIMIT 100
)
SELECT model_id, count(*) AS slow_jobs
FROM slowest
GROUP BY ALL
ORDER BY slow_jobs DESC, model_id NULLS FIRST
