-- uses: silver
SELECT trade_id, version, symbol, side, quantity, price, executed_at, desk, ingested_at, notional FROM silver
