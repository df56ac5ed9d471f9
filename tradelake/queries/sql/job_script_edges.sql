-- uses: script_jobs, jobs
WITH listed AS (
    SELECT file_name, job_no, generate_subscripts(depends_on, 1)::INTEGER AS edge_no, job_name,
           unnest(depends_on) AS prerequisite
    FROM script_jobs
)
SELECT *, CASE WHEN EXISTS (FROM script_jobs j
                            WHERE j.file_name = e.file_name AND upper(j.job_name) = upper(prerequisite))
               THEN 'same_file'
               WHEN upper(prerequisite) IN (SELECT upper(job_name) FROM script_jobs) THEN 'other_file'
               WHEN upper(prerequisite) IN (SELECT job_name FROM jobs) THEN 'catalog'
               ELSE 'unknown' END AS defined_in
FROM listed e
