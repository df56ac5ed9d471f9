-- uses: silver
WITH candidates AS (
    SELECT 'silver' AS candidate, trade_id, version, symbol, side, desk, round(notional, 6) AS notional FROM silver
    UNION ALL
    SELECT 'staged', trade_id, version, symbol, side, desk, notional FROM staged_trades
), findings AS (
    SELECT candidate, trade_id, unnest([
               CASE WHEN version IS NULL THEN ['version', 'null_value'] END,
               CASE WHEN symbol IS NULL THEN ['symbol', 'null_value'] END,
               CASE WHEN length(trade_id) > 64 THEN ['trade_id', 'too_long'] END,
               CASE WHEN length(symbol) > 24 THEN ['symbol', 'too_long'] END,
               CASE WHEN length(side) > 4 THEN ['side', 'too_long'] END,
               CASE WHEN length(desk) > 48 THEN ['desk', 'too_long'] END,
               CASE WHEN notional >= 10000000000000000000000 THEN ['notional', 'out_of_range'] END,
               CASE WHEN count(*) OVER (PARTITION BY candidate, trade_id) > 1
                    THEN ['trade_id', 'duplicate_key'] END
           ]) AS finding
    FROM candidates
)
SELECT candidate, trade_id, finding[1] AS column_name, finding[2] AS violation, count(*) AS row_count
FROM findings
WHERE finding IS NOT NULL
GROUP BY ALL
