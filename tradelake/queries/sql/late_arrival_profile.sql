-- uses: valid
WITH messages AS (
    SELECT CASE WHEN version > 1 THEN 'amendment' ELSE 'original' END AS kind,
           (ingest_date - trade_date)::INTEGER AS lag_days
    FROM valid
    WHERE version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id, version ORDER BY ingested_at, executed_at) = 1
)
SELECT kind, lag_days, count(*) AS message_count, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY kind ORDER BY lag_days) AS share FROM messages)
GROUP BY ALL
