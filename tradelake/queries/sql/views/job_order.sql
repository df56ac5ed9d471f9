-- uses: jobs, edges, orderable
WITH RECURSIVE depths AS (
    SELECT job_name, 0 AS depth FROM orderable
    UNION
    SELECT e.job_name, depth + 1
    FROM depths d JOIN edges e ON e.prerequisite = d.job_name JOIN orderable o ON o.job_name = e.job_name
), levels AS (
    SELECT job_name, max(depth) AS job_level, row_number() OVER (ORDER BY max(depth), job_name) AS run_order
    FROM depths
    GROUP BY job_name
), dangling AS (
    SELECT job_name FROM (SELECT job_name, upper(unnest(depends_on)) AS name FROM jobs)
    WHERE name NOT IN (SELECT job_name FROM jobs)
)
SELECT job_name, job_level, run_order, job_name IN (FROM dangling) AS has_unknown
FROM jobs LEFT JOIN levels USING (job_name)
