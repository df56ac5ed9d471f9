-- uses: script_jobs
SELECT file_name, job_no, job_name, 'missing_command' AS problem, NULL::VARCHAR AS prerequisite
FROM script_jobs
WHERE coalesce(command, '') = ''
UNION
SELECT file_name, job_no, job_name, 'unknown_dependency', prerequisite
FROM (SELECT *, unnest(depends_on) AS prerequisite FROM script_jobs)
WHERE upper(prerequisite) NOT IN (SELECT upper(job_name) FROM script_jobs)
