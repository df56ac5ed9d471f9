-- uses: silver
SELECT trade_id, version, s.symbol, side, quantity, price, executed_at, desk, notional, valid_from AS instrument_from,
       instrument_name, asset_class, sector, lot_size, coalesce(valid_from >= DATE '2026-07-01', false) AS restated
FROM silver s LEFT JOIN instruments i ON s.symbol = i.symbol AND valid_from <= trade_date
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY valid_from DESC) = 1
