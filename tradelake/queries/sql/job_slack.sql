-- uses: edges, usual, finishes
WITH RECURSIVE deadlines AS (
    SELECT job_name, (SELECT max(finish_ms) FROM finishes) - usual_ms AS start_by FROM usual
    UNION
    SELECT e.prerequisite, start_by - usual_ms
    FROM deadlines d JOIN edges e USING (job_name) JOIN usual u ON u.job_name = e.prerequisite
)
SELECT job_name, usual_ms, finish_ms - usual_ms AS earliest_start_ms, min(start_by) AS latest_start_ms,
       min(start_by) - (finish_ms - usual_ms) AS slack_ms
FROM usual JOIN finishes USING (job_name) JOIN deadlines USING (job_name)
GROUP BY job_name, usual_ms, finish_ms
