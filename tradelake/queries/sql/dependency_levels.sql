-- uses: job_order
SELECT * FROM job_order
