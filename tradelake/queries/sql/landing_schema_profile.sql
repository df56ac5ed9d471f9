-- uses: landed
WITH members AS (
    SELECT file_name, arrived_at, m.key AS field_name,
           CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(m.type) END AS value_type
    FROM landed, json_each(document) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY file_name, line_no, m.key)
)
SELECT field_name, value_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       field_name IN ('trade_id', 'version', 'symbol', 'side', 'quantity', 'price', 'executed_at', 'desk')
           AS is_expected
FROM members
GROUP BY field_name, value_type
