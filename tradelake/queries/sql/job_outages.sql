-- uses: runs
WITH finished AS (
    SELECT *, count(*) FILTER (status = 'Succeeded') OVER (
                  PARTITION BY job_name ORDER BY completed_at DESC, run_id DESC) AS successes_ahead
    FROM runs
    WHERE completed_at IS NOT NULL AND status IN ('Succeeded', 'Failed')
)
SELECT job_name, first(run_id ORDER BY completed_at, run_id) AS first_run_id, min(completed_at) AS began_at,
       count(*) FILTER (status = 'Failed') AS failed_runs,
       count(*) FILTER (status = 'Failed' AND attempt = 0) AS blocked_runs,
       max(completed_at) FILTER (status = 'Succeeded') AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(began_at)) / 1e6 AS outage_seconds
FROM finished
GROUP BY job_name, successes_ahead
HAVING failed_runs > 0
