SELECT job_id, issue_date, finish_date FROM repair_jobs WHERE status = 'Finished' AND finish_date < issue_date
