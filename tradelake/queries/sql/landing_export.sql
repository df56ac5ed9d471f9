SELECT trade_id, version, symbol, side, quantity, price, executed_at, desk, 8 AS member_count
FROM curated_trades
