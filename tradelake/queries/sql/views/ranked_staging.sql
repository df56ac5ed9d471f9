SELECT *, row_number() OVER (
              PARTITION BY trade_id
              ORDER BY version DESC, symbol DESC, side DESC, quantity DESC, price DESC, executed_at DESC,
                       desk DESC NULLS LAST, notional DESC) AS version_rank,
       count(*) OVER (PARTITION BY trade_id) AS staged_count
FROM staged_trades
