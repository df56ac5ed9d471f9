WITH waiting AS (SELECT trade_id, max(version) AS version, count(*) AS n FROM staged_trades GROUP BY ALL)
SELECT trade_id,
       CASE WHEN c.version IS NULL THEN 'insert' WHEN w.version IS NULL THEN 'untouched'
            WHEN w.version > c.version THEN 'update' ELSE 'stale' END AS change,
       c.version AS stored_version, w.version AS staged_version, coalesce(n, 0) AS staged_count
FROM curated_trades c FULL JOIN waiting w USING (trade_id)
