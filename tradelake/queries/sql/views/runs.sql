SELECT * REPLACE (upper(job_name) AS job_name), epoch_us(completed_at) - epoch_us(started_at) AS micros
FROM job_runs
