SELECT mechanic_id, concat(first_name, ' ', last_name) AS mechanic, count(*) AS jobs
FROM repair_jobs
JOIN people ON person_id = mechanic_id AND kind = 'mechanic'
WHERE status <> 'Finished'
GROUP BY ALL
HAVING jobs > 1
ORDER BY jobs DESC, mechanic_id
LIMIT 3
