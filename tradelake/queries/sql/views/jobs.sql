SELECT * REPLACE (upper(job_name) AS job_name) FROM job_catalog
