-- uses: jobs, needs
WITH others AS (SELECT * FROM needs WHERE job_name <> prerequisite),
     graded AS (
         SELECT job_name, coalesce(list_position(['Critical', 'High', 'Normal', 'Low'], priority), 3) AS grade
         FROM jobs
     )
SELECT job_name, (SELECT count(*) FROM others o WHERE o.job_name = j.job_name) AS upstream_count,
       (SELECT count(*) FROM others o WHERE o.prerequisite = j.job_name) AS downstream_count,
       ['Critical', 'High', 'Normal', 'Low'][least(j.grade, (
           SELECT min(g.grade) FROM others o JOIN graded g USING (job_name) WHERE o.prerequisite = j.job_name
       ))] AS effective_priority
FROM graded j
