-- uses: script_jobs
WITH checked AS (
    SELECT file_name, job_no, job_name, unnest([
               CASE WHEN regexp_matches(condition, '\||\b[oO][rR]\b') THEN 'or_condition' END,
               CASE WHEN regexp_matches(condition, '[a-rt-zA-RT-Z]\(') THEN 'ignored_test' END,
               CASE WHEN regexp_matches(condition, '[sS]\([^)]*,[^)]*\)') THEN 'look_back' END,
               CASE WHEN regexp_matches(job_name, '\s[a-zA-Z_]+\s*:') THEN 'joined_attribute' END,
               CASE WHEN contains(start_times, ',') THEN 'several_start_times' END,
               CASE WHEN (retries_text IS NOT NULL AND max_retries IS NULL)
                      OR (priority_text IS NOT NULL AND priority_no IS NULL) THEN 'bad_integer' END,
               CASE WHEN has_repeats THEN 'repeated_attribute' END
           ]) AS warning
    FROM script_jobs
)
SELECT * FROM checked WHERE warning IS NOT NULL
