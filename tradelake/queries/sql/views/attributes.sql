WITH files AS (
    SELECT file_name,
           regexp_split_to_array(regexp_replace(file_text, '/\*.*?\*/', '', 'gs'), '\r\n|\r|\n') AS lines
    FROM job_scripts
), lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), pairs AS (
    SELECT file_name, line_no, lower(regexp_extract(line, '[A-Za-z_]+')) AS attr_key,
           trim(regexp_extract(line, ':\s*(.*?)\s*$', 1), '"') AS attr_value
    FROM lines
    WHERE regexp_matches(line, '^\s*[A-Za-z_]+\s*:.')
), numbered AS (
    SELECT *, count(*) FILTER (attr_key = 'insert_job') OVER (PARTITION BY file_name ORDER BY line_no) AS job_no
    FROM pairs
)
SELECT file_name, job_no::INTEGER AS job_no, (row_number() OVER job)::INTEGER AS attr_no,
       first_value(attr_value) OVER job AS job_name, attr_key, attr_value
FROM numbered
WHERE job_no > 0
WINDOW job AS (PARTITION BY file_name, job_no ORDER BY line_no)
