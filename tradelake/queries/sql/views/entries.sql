-- The usable manifest entries, with their optional values as JSON. Place 1 is the first entry of a name.
WITH files AS (
    SELECT file_name, json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]') AS objects
    FROM job_manifests
), objects AS (
    SELECT file_name, unnest(objects) AS object, generate_subscripts(objects, 1)::INTEGER AS entry_no
    FROM files
    WHERE len(list_filter(objects, lambda o: coalesce(json_type(o), '') <> 'OBJECT')) = 0
), fields AS (
    SELECT file_name, entry_no,
           last(m.value ->> '$' ORDER BY m.id) FILTER (lower(m.key) = 'name') AS job_name,
           last(m.value ORDER BY m.id) FILTER (lower(m.key) = 'description') AS description,
           last(m.value ->> '$' ORDER BY m.id) FILTER (lower(m.key) = 'command') AS command,
           last(m.value ORDER BY m.id) FILTER (lower(m.key) = 'machine') AS machine,
           last(m.value ORDER BY m.id) FILTER (lower(m.key) = 'dependson') AS depends_on,
           last(m.value ORDER BY m.id) FILTER (lower(m.key) = 'calendar') AS calendar,
           last(m.value ORDER BY m.id) FILTER (lower(m.key) = 'starttime') AS start_time,
           last(m.value ORDER BY m.id) FILTER (lower(m.key) = 'maxretries') AS max_retries,
           last(m.value ORDER BY m.id) FILTER (lower(m.key) = 'priority') AS priority
    FROM objects, json_each(object) m
    GROUP BY file_name, entry_no
)
SELECT *, row_number() OVER (PARTITION BY upper(job_name) ORDER BY file_name, entry_no) AS place
FROM fields
WHERE job_name IS NOT NULL AND command IS NOT NULL
