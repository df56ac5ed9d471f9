-- uses: jobs, needs
-- The jobs that are neither on a cycle nor downstream of one.
SELECT job_name FROM jobs
EXCEPT
SELECT job_name FROM needs WHERE prerequisite IN (SELECT job_name FROM needs WHERE job_name = prerequisite)
