-- uses: entries
SELECT e.file_name, e.entry_no, e.job_name, coalesce(c.job_name, w.job_name) AS winner_name,
       CASE WHEN c.job_name IS NULL THEN w.file_name END AS winner_file,
       e.command IS NOT DISTINCT FROM CASE WHEN c.job_name IS NULL THEN w.command ELSE c.command END AS same_command
FROM entries e
JOIN entries w ON upper(w.job_name) = upper(e.job_name) AND w.place = 1
LEFT JOIN job_catalog c ON upper(c.job_name) = upper(e.job_name)
WHERE e.place > 1 OR c.job_name IS NOT NULL
