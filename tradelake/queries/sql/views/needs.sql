-- uses: edges
-- Every job with everything that it needs, directly or not.
WITH RECURSIVE closure AS (
    SELECT job_name, prerequisite FROM edges
    UNION
    SELECT c.job_name, e.prerequisite FROM closure c JOIN edges e ON c.prerequisite = e.job_name
)
SELECT * FROM closure
