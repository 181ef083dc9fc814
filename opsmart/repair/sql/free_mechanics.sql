SELECT person_id AS mechanic_id, concat(first_name, ' ', last_name) AS available
FROM people
WHERE kind = 'mechanic'
    AND NOT EXISTS (
        FROM repair_jobs job WHERE job.mechanic_id = person_id AND job.status IN ('Pending', 'In Progress')
    )
ORDER BY person_id
