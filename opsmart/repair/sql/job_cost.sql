WITH lines AS (
    SELECT job_id, unnest(order_lines) AS line FROM repair_orders SEMI JOIN repair_jobs USING (job_id)
)
SELECT seq, job_id, coalesce(sum(price), 0)::DECIMAL(18, 2) AS cost
FROM (SELECT DISTINCT seq, job_id FROM requests WHERE kind = 'get_cost')
LEFT JOIN lines USING (job_id)
LEFT JOIN assets ON code = line.serial_number AND kind = 'spare'
GROUP BY ALL
