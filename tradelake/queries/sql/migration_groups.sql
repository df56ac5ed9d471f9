-- uses: script_jobs
WITH RECURSIVE mentions AS (
    SELECT file_name, upper(unnest(list_append(depends_on, job_name))) AS name FROM script_jobs
), one_way AS (
    SELECT m.file_name AS a, j.file_name AS b FROM mentions m JOIN script_jobs j ON m.name = upper(j.job_name)
), links AS (
    SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), joined AS (
    SELECT file_name, file_name AS other FROM job_scripts
    UNION
    SELECT file_name, b FROM joined JOIN links ON other = a
)
SELECT j.file_name, min(other) AS group_id, count(*) AS group_files, coalesce(sum(n), 0)::BIGINT AS group_jobs
FROM joined j LEFT JOIN (SELECT file_name, count(*) AS n FROM script_jobs GROUP BY ALL) c ON c.file_name = other
GROUP BY ALL
