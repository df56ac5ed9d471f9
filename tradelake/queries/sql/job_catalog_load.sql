-- uses: entries, jobs
SELECT *, NULL::VARCHAR AS source_file FROM job_catalog
UNION ALL
SELECT job_name, CASE WHEN json_type(description) = 'VARCHAR' THEN description ->> '$' END, command,
       CASE WHEN json_type(machine) = 'VARCHAR' THEN machine ->> '$' ELSE 'azure-batch-pool' END,
       CASE WHEN list_has_all(['VARCHAR', 'NULL'], json_type(depends_on, '$[*]'))
            THEN depends_on ->> '$[*]' ELSE [] END,
       CASE WHEN json_type(calendar) = 'VARCHAR' THEN calendar ->> '$' END,
       CASE WHEN regexp_full_match(start_time, '"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"') THEN start_time ->> '$' END,
       coalesce(TRY_CAST(regexp_extract(max_retries, '^-?\d+$') AS INTEGER), 3),
       CASE WHEN lower(priority) IN ('0', '"low"') THEN 'Low' WHEN lower(priority) IN ('2', '"high"') THEN 'High'
            WHEN lower(priority) IN ('3', '"critical"') THEN 'Critical' ELSE 'Normal' END,
       file_name
FROM entries
WHERE place = 1 AND upper(job_name) NOT IN (SELECT job_name FROM jobs)
