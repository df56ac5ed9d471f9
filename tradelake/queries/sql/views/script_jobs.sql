-- uses: attributes
SELECT file_name, job_no, job_name,
       max_by(attr_value, attr_no) FILTER (attr_key = 'command') AS command,
       max_by(attr_value, attr_no) FILTER (attr_key = 'description') AS description,
       max_by(attr_value, attr_no) FILTER (attr_key = 'machine') AS machine,
       max_by(attr_value, attr_no) FILTER (attr_key = 'condition') AS condition,
       max_by(attr_value, attr_no) FILTER (attr_key = 'run_calendar') AS calendar,
       max_by(attr_value, attr_no) FILTER (attr_key = 'start_times') AS start_times,
       max_by(attr_value, attr_no) FILTER (attr_key = 'n_retrys') AS retries_text,
       max_by(attr_value, attr_no) FILTER (attr_key = 'priority') AS priority_text,
       count(*) > count(DISTINCT attr_key) AS has_repeats,
       regexp_extract_all(coalesce(condition, ''), '[sS]\(([^)]+)\)', 1) AS depends_on,
       TRY_CAST(regexp_extract(retries_text, '^[+-]?\d+$') AS INTEGER) AS max_retries,
       TRY_CAST(regexp_extract(priority_text, '^[+-]?\d+$') AS INTEGER) AS priority_no
FROM attributes
GROUP BY file_name, job_no, job_name
