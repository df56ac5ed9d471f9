-- uses: script_jobs
SELECT file_name, job_no, job_name, coalesce(command, '') AS command, description, machine, depends_on, calendar,
       start || CASE WHEN len(string_split(start, ':')) = 3 THEN '' ELSE ':00' END AS start_time, max_retries,
       CASE WHEN priority_no = 1 THEN 'Critical' WHEN priority_no = 2 THEN 'High' WHEN priority_no = 4 THEN 'Low'
            WHEN priority_no IS NOT NULL THEN 'Normal' END AS priority
FROM (SELECT *, trim(regexp_replace(start_times, '^\s+|\s+$', '', 'g'), '"') AS start FROM script_jobs)
