SELECT job_id, coalesce(sum(price * line.quantity), 0)::DECIMAL(38, 2) AS total
FROM repair_jobs
LEFT JOIN (SELECT job_id, unnest(order_lines) AS line FROM repair_orders) USING (job_id)
LEFT JOIN assets ON code = line.serial_number AND kind = 'spare'
WHERE status = 'Finished'
GROUP BY job_id
ORDER BY total DESC, job_id
