SELECT
    job.model_id,
    appliance.name,
    count(DISTINCT job_id) AS times_serviced,
    coalesce(sum(spare.price * line.quantity), 0)::DECIMAL(38, 2) AS total_parts
FROM repair_jobs job
JOIN lookups appliance ON appliance.lookup_id = job.model_id AND appliance.kind = 'appliance'
LEFT JOIN (SELECT job_id, unnest(order_lines) AS line FROM repair_orders) USING (job_id)
LEFT JOIN assets spare ON spare.code = line.serial_number AND spare.kind = 'spare'
GROUP BY ALL
ORDER BY times_serviced DESC, job.model_id
LIMIT 1
