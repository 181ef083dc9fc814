WITH spans AS (
    SELECT model_id, coalesce(finish_date, DATE '2017-04-24') - issue_date AS span FROM repair_jobs
)
SELECT model_id, name, concat(sum(span) // count(span), ' days') AS average_service_time
FROM spans
JOIN lookups ON lookup_id = model_id AND kind = 'appliance'
GROUP BY model_id, name
ORDER BY sum(span) // count(span) NULLS FIRST, model_id
