-- uses: failures
WITH waits AS (
    SELECT job_name, (epoch_us(next_started_at) - epoch_us(completed_at)) / 1e6 AS wait,
           least(5 * pow(2, least(attempt_no - 1, 10)), 300) AS due
    FROM failures
)
SELECT job_name, count(*) AS wait_count, count(*) FILTER (wait < due) AS early_count,
       count(*) FILTER (wait > 1.25 * due) AS late_count, min(wait) AS shortest_seconds,
       greatest(max(wait - 1.25 * due), 0) AS worst_excess_seconds
FROM waits
WHERE wait IS NOT NULL
GROUP BY ALL
