-- uses: runs, jobs
WITH delays AS (
    SELECT job_name, priority, timezone('UTC', started_at)::DATE AS run_date,
           (epoch_us(started_at) - epoch_us(run_date + TRY_CAST(start_time AS TIME))) / 1e6 AS delay
    FROM runs JOIN jobs USING (job_name)
    WHERE started_at IS NOT NULL AND regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT run_date, priority, count(*) AS run_count, count(*) FILTER (delay > 900) AS late_count,
       count(*) FILTER (delay < 0) AS early_count, max(delay) AS max_delay_seconds,
       first(job_name ORDER BY delay DESC, job_name) AS worst_job
FROM delays
GROUP BY ALL
