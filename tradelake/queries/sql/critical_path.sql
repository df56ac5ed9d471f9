-- uses: edges, usual, finishes
WITH holders AS (
    SELECT e.job_name, first(prerequisite ORDER BY finish_ms DESC, prerequisite) AS held_by
    FROM edges e JOIN finishes f ON f.job_name = e.prerequisite
    GROUP BY ALL
)
SELECT job_name, usual_ms, finish_ms, held_by
FROM usual JOIN finishes USING (job_name) LEFT JOIN holders USING (job_name)
