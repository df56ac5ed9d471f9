-- uses: runs, orderable
-- The median milliseconds of each orderable job's successful runs.
SELECT job_name, coalesce(list(micros // 1000 ORDER BY micros)[(count(*) + 1) // 2], 0) AS usual_ms
FROM orderable LEFT JOIN (FROM runs WHERE status = 'Succeeded' AND micros >= 0) USING (job_name)
GROUP BY job_name
