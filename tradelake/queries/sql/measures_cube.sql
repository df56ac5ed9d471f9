-- uses: dated
SELECT grouping(trade_month, symbol, desk, side)::INTEGER AS rolled_up, trade_month, symbol, desk, side,
       count(*) AS trade_count, sum(notional) AS total_notional, sum(price)::DOUBLE / count(*) AS avg_price
FROM dated
GROUP BY CUBE (trade_month, symbol, desk, side)
HAVING count(*) > 0
