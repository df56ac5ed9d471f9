-- uses: jobs, edges, latest_runs
WITH RECURSIVE causes AS (
    SELECT job_name FROM latest_runs SEMI JOIN jobs USING (job_name) WHERE status = 'Failed' AND attempt > 0
), reached(job_name, cause, distance) USING KEY (job_name, cause) AS (
    SELECT job_name, job_name, 0 FROM causes
    UNION ALL
    SELECT DISTINCT e.job_name, r.cause, r.distance + 1
    FROM reached r JOIN edges e ON e.prerequisite = r.job_name
    ANTI JOIN recurring.reached seen ON seen.job_name = e.job_name AND seen.cause = r.cause
)
SELECT job_name, bool_or(distance = 0) AS is_cause, bool_or(distance > 0) AS blocked_by_upstream,
       first(cause ORDER BY distance, cause) FILTER (distance > 0) AS nearest_cause,
       min(distance) FILTER (distance > 0) AS distance
FROM reached
GROUP BY job_name
