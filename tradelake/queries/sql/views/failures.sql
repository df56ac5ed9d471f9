-- uses: runs
-- Each failed try once, with its job and the try that followed.
WITH tries AS (SELECT DISTINCT * FROM job_attempts)
SELECT t.*, r.job_name, n.status AS next_status, n.started_at AS next_started_at
FROM tries t
LEFT JOIN tries n ON n.run_id = t.run_id AND n.attempt_no = t.attempt_no + 1
LEFT JOIN runs r ON r.run_id = t.run_id
WHERE t.status = 'Failed'
