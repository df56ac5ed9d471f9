WITH gaps AS (
    SELECT *, epoch_us(executed_at) - lag(epoch_us(executed_at)) OVER (
                  PARTITION BY symbol, side, quantity, price, desk ORDER BY executed_at, trade_id) AS gap
    FROM curated_trades
), numbered AS (
    SELECT *, count(*) FILTER (gap > 2000000) OVER (
                  PARTITION BY symbol, side, quantity, price, desk ORDER BY executed_at, trade_id) AS series_no
    FROM gaps
)
SELECT trade_id, first_value(trade_id) OVER series AS first_trade_id, count(*) OVER series AS series_size,
       epoch_us(executed_at) - epoch_us(min(executed_at) OVER series) AS gap_micros, notional
FROM numbered
WINDOW series AS (PARTITION BY symbol, side, quantity, price, desk, series_no ORDER BY executed_at, trade_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY trade_id <> first_trade_id
