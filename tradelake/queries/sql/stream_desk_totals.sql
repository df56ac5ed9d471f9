-- uses: silver
SELECT trade_date, desk, side, count(*) AS trade_count, sum(quantity)::DECIMAL(28, 4) AS total_quantity,
       sum(notional) AS total_notional
FROM silver
GROUP BY ALL
