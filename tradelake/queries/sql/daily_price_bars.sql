-- uses: dated
SELECT symbol, trade_date, first(price ORDER BY executed_at, trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY executed_at, trade_id) AS close_price,
       count(*) AS trade_count, sum(quantity)::DECIMAL(28, 4) AS total_quantity,
       sum(quantity::DECIMAL(19, 4) * price)::DOUBLE / nullif(sum(quantity), 0)::DOUBLE AS weighted_price,
       sum(price)::DOUBLE / count(*) AS avg_price
FROM dated
GROUP BY ALL
