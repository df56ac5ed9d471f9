-- uses: runs, jobs
WITH events AS (
    SELECT machine, unnest([started_at, completed_at]) AS instant, unnest([1, -1]) AS step
    FROM runs LEFT JOIN jobs USING (job_name)
    WHERE micros > 0
), levels AS (
    SELECT *, sum(step) OVER timeline AS active, epoch_us(lead(instant) OVER timeline) - epoch_us(instant) AS lasts
    FROM events
    WINDOW timeline AS (PARTITION BY machine ORDER BY instant)
)
SELECT machine, count(*) // 2 AS run_count, max(active)::BIGINT AS peak_runs,
       first(instant ORDER BY active DESC, instant) AS first_peak_at,
       sum(lasts) FILTER (active > 0) / 1e6 AS busy_seconds
FROM levels
GROUP BY machine
