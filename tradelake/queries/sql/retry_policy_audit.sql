-- uses: jobs, runs
SELECT job_name, max_retries, count(*) FILTER (attempt > 1) AS retried_runs,
       count(*) FILTER (status = 'Failed' AND attempt = max_retries + 1) AS exhausted_runs,
       count(*) FILTER (status = 'Failed' AND attempt <= max_retries) AS gave_up_runs,
       count(*) FILTER (attempt > max_retries + 1) AS over_limit_runs,
       coalesce(sum(list_sum([least(5 * 2 ** n, 300) FOR n IN range(attempt - 1)])), 0) AS waited_seconds,
       coalesce(list_sum([least(5 * 2 ** n, 300) * 1.25 FOR n IN range(max_retries)]), 0) AS worst_wait_seconds
FROM jobs LEFT JOIN (FROM runs WHERE attempt > 0) USING (job_name)
GROUP BY job_name, max_retries
