-- uses: runs
WITH counted AS (
    SELECT job_name, count(*) AS run_count, count(*) FILTER (status = 'Succeeded') AS succeeded_count,
           count(*) FILTER (status = 'Failed' AND attempt <> 0) AS failed_count,
           count(*) FILTER (status = 'Failed' AND attempt = 0) AS blocked_count,
           count(*) FILTER (status = 'Succeeded' AND attempt > 1) AS recovered_count,
           list(micros ORDER BY micros) FILTER (status = 'Succeeded' AND micros >= 0) AS times
    FROM runs
    GROUP BY ALL
)
SELECT * EXCLUDE (times), succeeded_count / nullif(succeeded_count + failed_count, 0) AS success_rate,
       times[(len(times) + 1) // 2] / 1e6 AS median_seconds,
       times[(95 * len(times) + 99) // 100] / 1e6 AS p95_seconds
FROM counted
