-- uses: runs
SELECT * FROM runs
QUALIFY row_number() OVER (
    PARTITION BY job_name ORDER BY coalesce(completed_at, started_at) DESC NULLS LAST, run_id DESC) = 1
