-- uses: runs, latest_runs, jobs
SELECT job_name, run_id, status, attempt, coalesce(status = 'Failed' AND attempt = 0, false) AS blocked_by_upstream,
       last_success_at, jobs.job_name IS NOT NULL AS registered
FROM latest_runs
LEFT JOIN (SELECT job_name, max(completed_at) AS last_success_at FROM runs WHERE status = 'Succeeded' GROUP BY ALL)
    USING (job_name)
FULL JOIN jobs USING (job_name)
