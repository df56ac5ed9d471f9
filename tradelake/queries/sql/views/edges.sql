-- uses: jobs
SELECT DISTINCT job_name, prerequisite
FROM (SELECT job_name, upper(unnest(depends_on)) AS prerequisite FROM jobs)
WHERE prerequisite IN (SELECT job_name FROM jobs)
