SELECT run_id, job_name, status, attempt, date_trunc('millisecond', started_at) AS started_at,
       date_trunc('millisecond', completed_at) AS completed_at, left(error_message, 2048) AS error_message,
       timezone('UTC', started_at)::DATE AS run_date
FROM job_runs
WHERE started_at IS NOT NULL AND length(job_name) <= 128 AND length(status) <= 16
