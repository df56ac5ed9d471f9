-- uses: dated
SELECT trade_date, symbol, desk, side, count(*) AS trade_count, sum(quantity)::DECIMAL(28, 4) AS total_quantity,
       sum(notional) AS total_notional, sum(price)::DOUBLE / count(*) AS avg_price
FROM dated
WHERE symbol IN ('QORVEN', 'ZELMAK') AND side = 'BUY' AND (desk IN ('EQUITY-NORTH', 'PROGRAM-1') OR desk IS NULL)
GROUP BY ALL
