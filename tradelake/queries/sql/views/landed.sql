-- The landing lines that are not blank. A line that is one JSON object is also given as a document.
SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS document
FROM landing_lines
WHERE regexp_matches(line_text, '\S')
