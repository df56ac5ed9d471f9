-- uses: typed
-- The valid rows. Of a trade's rows, the one with the least standing wins.
SELECT *, row_number() OVER (
              PARTITION BY trade_id
              ORDER BY version DESC NULLS LAST, symbol DESC NULLS LAST, side DESC, quantity DESC, price DESC,
                       executed_at DESC, desk DESC NULLS LAST, ingested_at DESC) AS standing,
       version IS NOT NULL AND symbol IS NOT NULL AND length(trade_id) <= 64 AND length(symbol) <= 24
           AND coalesce(length(desk), 0) <= 48 AND round(notional, 6) < 10000000000000000000000 AS fits
FROM typed
WHERE len(reasons) = 0
