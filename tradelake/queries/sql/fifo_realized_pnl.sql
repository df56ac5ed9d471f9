-- uses: dated
WITH lots AS (
    SELECT *, sum(quantity) OVER (PARTITION BY desk, symbol, side ORDER BY executed_at, trade_id) AS high,
           high - quantity AS low
    FROM dated
    WHERE quantity > 0
), matches AS (
    SELECT b.desk, b.symbol, greatest(b.trade_date, s.trade_date) AS realized_date,
           (least(b.high, s.high) - greatest(b.low, s.low))::DECIMAL(19, 4) AS quantity, s.price - b.price AS gain
    FROM lots b JOIN lots s
      ON b.desk IS NOT DISTINCT FROM s.desk AND b.symbol = s.symbol AND b.low < s.high AND s.low < b.high
    WHERE b.side = 'BUY' AND s.side = 'SELL'
)
SELECT desk, symbol, realized_date, sum(quantity)::DECIMAL(28, 4) AS matched_quantity,
       sum(quantity * gain) AS realized_pnl, count(*) AS pair_count
FROM matches
GROUP BY ALL
