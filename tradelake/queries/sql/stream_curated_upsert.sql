-- uses: messages=landed_messages, valid
WITH offers AS (
    SELECT * EXCLUDE (updated_at), NULL AS source_file FROM curated_trades
    UNION ALL
    SELECT trade_id, version, symbol, side, quantity, price, round(notional, 6)::DECIMAL(28, 6), executed_at,
           desk, source_file
    FROM valid
    WHERE fits
)
SELECT * EXCLUDE (source_file),
       CASE WHEN source_file IS NULL THEN 'unchanged'
            WHEN trade_id IN (SELECT trade_id FROM curated_trades) THEN 'updated' ELSE 'inserted' END AS origin
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY trade_id
    ORDER BY version DESC, source_file NULLS FIRST, symbol DESC, side DESC, quantity DESC, price DESC,
             executed_at DESC, desk DESC NULLS LAST) = 1
