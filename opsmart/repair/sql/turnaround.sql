SELECT
    mechanic_id,
    concat(first_name, ' ', last_name) AS mechanic,
    sum(finish_date - issue_date)::BIGINT // count(finish_date - issue_date) AS average_days
FROM repair_jobs
JOIN people ON person_id = mechanic_id AND kind = 'mechanic'
GROUP BY ALL
ORDER BY mechanic_id
