-- uses: silver
SELECT trade_date, symbol, desk, side, count(*) AS trade_count,
       sum(quantity)::DECIMAL(28, 4) AS total_quantity, sum(notional) AS total_notional,
       sum(price)::DECIMAL(28, 6) AS sum_price, sum(price)::DOUBLE / count(*) AS avg_price
FROM silver
GROUP BY ALL
