-- uses: jobs, edges, needs, latest_runs
WITH RECURSIVE failed AS (
    SELECT job_name FROM latest_runs SEMI JOIN jobs USING (job_name) WHERE status = 'Failed'
), planned AS (
    FROM failed UNION SELECT job_name FROM needs WHERE prerequisite IN (FROM failed)
), runnable AS (
    FROM planned
    EXCEPT
    SELECT job_name FROM needs
    WHERE prerequisite IN (SELECT job_name FROM needs SEMI JOIN planned USING (job_name)
                           WHERE job_name = prerequisite)
), depths AS (
    SELECT job_name, 0 AS depth FROM runnable
    UNION
    SELECT e.job_name, depth + 1
    FROM depths d JOIN edges e ON e.prerequisite = d.job_name JOIN runnable r ON r.job_name = e.job_name
)
SELECT job_name, CASE WHEN job_name IN (FROM failed) THEN 'failed' ELSE 'downstream' END AS reason, wave
FROM planned LEFT JOIN (SELECT job_name, max(depth) AS wave FROM depths GROUP BY ALL) USING (job_name)
