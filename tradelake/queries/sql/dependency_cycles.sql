-- uses: edges, needs
SELECT a.job_name, min(a.prerequisite) AS cycle_id, count(*) AS group_size,
       a.job_name IN (SELECT job_name FROM edges WHERE job_name = prerequisite) AS needs_itself
FROM needs a JOIN needs b ON a.job_name = b.prerequisite AND a.prerequisite = b.job_name
GROUP BY a.job_name
