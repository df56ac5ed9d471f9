-- uses: script_jobs
-- The catalog with the script jobs added. The first definition of a name wins.
SELECT upper(job_name) AS job_name, depends_on, file_name AS source_file
FROM (FROM job_catalog UNION ALL BY NAME FROM script_jobs) offered
QUALIFY row_number() OVER (PARTITION BY upper(offered.job_name) ORDER BY file_name NULLS FIRST, job_no) = 1
