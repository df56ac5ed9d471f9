-- uses: dated
WITH markets AS (
    SELECT symbol, trade_date, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS day_trades
    FROM dated
    GROUP BY symbol, trade_date
)
SELECT trade_id, symbol, trade_date, price, median_price, day_trades,
       (price - median_price)::DOUBLE / median_price::DOUBLE AS deviation
FROM dated JOIN markets USING (symbol, trade_date)
WHERE day_trades >= 3 AND median_price > 0 AND abs(price - median_price)::DECIMAL(28, 6) * 20 > median_price
