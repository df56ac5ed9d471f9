-- uses: silver
WITH newest AS (
    SELECT * FROM instruments QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY valid_from DESC) = 1
)
SELECT trade_id, version, s.symbol, notional, instrument_name, asset_class, sector,
       i.symbol IS NOT NULL AS instrument_known
FROM silver s LEFT JOIN newest i ON s.symbol = i.symbol
