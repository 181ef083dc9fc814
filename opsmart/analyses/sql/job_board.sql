SELECT
    job_id,
    coalesce(status, 'Unknown') AS status,
    coalesce(finish_date, DATE '2017-04-24') AS worked_until,
    coalesce(len(spares_needed), 0)::INTEGER AS spares_listed
FROM repair_jobs
