-- uses: typed, silver
WITH repaired AS (
    SELECT trade_id, version, symbol,
           CASE trim(side, ' ') WHEN 'B' THEN 'BUY' WHEN 'S' THEN 'SELL' ELSE trim(side, ' ') END AS side,
           TRY_CAST(replace(raw.quantity, ',', '') AS DECIMAL(18, 4)) AS quantity, price, executed_at, desk
    FROM typed
    WHERE len(reasons) > 0
), recovered AS (
    SELECT * FROM repaired
    WHERE trade_id IS NOT NULL AND executed_at IS NOT NULL AND quantity > 0 AND price > 0
      AND side IN ('BUY', 'SELL')
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY version DESC NULLS LAST, symbol DESC NULLS LAST, side DESC, quantity DESC, price DESC,
                 executed_at DESC, desk DESC NULLS LAST) = 1
)
SELECT r.*, CASE WHEN s.trade_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.version AS previous_version
FROM recovered r LEFT JOIN silver s ON r.trade_id = s.trade_id
WHERE s.trade_id IS NULL OR r.version > s.version OR (r.version IS NOT NULL AND s.version IS NULL)
