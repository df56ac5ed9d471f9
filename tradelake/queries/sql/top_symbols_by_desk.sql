-- uses: dated
WITH ranked AS (
    SELECT trade_month, desk, symbol,
           (row_number() OVER (PARTITION BY trade_month, desk ORDER BY sum(notional) DESC, symbol))::INTEGER
               AS symbol_rank,
           count(*) AS trade_count, sum(notional) AS total_notional,
           sum(notional)::DOUBLE / nullif(sum(sum(notional)) OVER (PARTITION BY trade_month, desk), 0)::DOUBLE
               AS desk_share
    FROM dated
    GROUP BY trade_month, desk, symbol
)
SELECT r.*, p.symbol_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.trade_month + INTERVAL 1 MONTH = r.trade_month AND p.desk IS NOT DISTINCT FROM r.desk AND p.symbol = r.symbol
WHERE r.symbol_rank <= 5
