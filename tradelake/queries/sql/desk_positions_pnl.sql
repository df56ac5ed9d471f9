-- uses: dated
WITH running AS (
    SELECT DISTINCT desk, symbol, trade_date,
           (sum(CASE side WHEN 'BUY' THEN quantity ELSE -quantity END) OVER book)::DECIMAL(28, 4) AS net_quantity,
           sum(CASE side WHEN 'SELL' THEN notional ELSE -notional END) OVER book AS cash,
           first_value(price) OVER (PARTITION BY symbol, trade_date ORDER BY executed_at DESC, trade_id DESC)
               AS mark_price
    FROM dated
    WHERE side IN ('BUY', 'SELL')
    WINDOW book AS (PARTITION BY desk, symbol ORDER BY trade_date)
)
SELECT *, round(net_quantity * mark_price, 6)::DECIMAL(38, 6) AS market_value, cash + market_value AS pnl
FROM running
