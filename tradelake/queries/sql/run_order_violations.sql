-- uses: runs, edges
SELECT r.run_id, prerequisite, r.job_name, r.started_at, s.completed_at AS last_success_at
FROM (SELECT * FROM runs JOIN edges USING (job_name) WHERE started_at IS NOT NULL) r
ASOF LEFT JOIN (SELECT * FROM runs WHERE status = 'Succeeded' AND completed_at IS NOT NULL) s
    ON s.job_name = prerequisite AND r.started_at >= s.completed_at
WHERE timezone('UTC', s.completed_at)::DATE IS DISTINCT FROM timezone('UTC', r.started_at)::DATE
