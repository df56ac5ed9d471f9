-- uses: dated
SELECT row_number() OVER (ORDER BY sum(notional) DESC, symbol, desk NULLS FIRST, side) AS sort_order,
       symbol, desk, side, count(*) AS trade_count, sum(quantity)::DECIMAL(28, 4) AS total_quantity,
       sum(notional) AS total_notional, sum(price)::DOUBLE / count(*) AS avg_price
FROM dated
WHERE trade_date = DATE '2026-07-01'
GROUP BY symbol, desk, side
