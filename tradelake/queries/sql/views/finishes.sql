-- uses: edges, usual
-- The earliest finish of each orderable job.
WITH RECURSIVE paths AS (
    SELECT job_name, usual_ms AS total FROM usual
    UNION
    SELECT e.job_name, total + usual_ms
    FROM paths p JOIN edges e ON e.prerequisite = p.job_name JOIN usual u ON u.job_name = e.job_name
)
SELECT job_name, max(total) AS finish_ms FROM paths GROUP BY ALL
