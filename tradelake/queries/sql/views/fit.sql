-- uses: silver
-- The silver trades that staging takes, as it stores them.
SELECT trade_id, version, symbol, side, quantity, price, round(notional, 6)::DECIMAL(28, 6) AS notional,
       date_trunc('millisecond', executed_at) AS executed_at, desk
FROM silver
WHERE fits
