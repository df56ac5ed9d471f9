-- uses: typed
WITH lost AS (
    SELECT 'version' AS field_name, raw.version AS text, source_file, ingested_at FROM typed WHERE version IS NULL
    UNION ALL SELECT 'quantity', raw.quantity, source_file, ingested_at FROM typed WHERE quantity IS NULL
    UNION ALL SELECT 'price', raw.price, source_file, ingested_at FROM typed WHERE price IS NULL
    UNION ALL SELECT 'executed_at', raw.executed_at, source_file, ingested_at FROM typed WHERE executed_at IS NULL
)
SELECT field_name, regexp_replace(text, '[0-9]', '9', 'g') AS shape, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count, min(text) AS example, min(ingested_at) AS first_seen
FROM lost
WHERE text IS NOT NULL
GROUP BY ALL
