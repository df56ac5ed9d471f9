SELECT row_number() OVER (ORDER BY started_at DESC NULLS LAST, run_id) AS sort_order, *,
       (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM job_runs
