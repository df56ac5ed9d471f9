-- uses: dated
SELECT trade_month, i.symbol IS NOT NULL AS instrument_known, asset_class, sector, count(*) AS trade_count,
       count(DISTINCT t.symbol) AS symbol_count, coalesce(sum(notional) FILTER (side = 'BUY'), 0) AS buy_notional,
       coalesce(sum(notional) FILTER (side = 'SELL'), 0) AS sell_notional
FROM dated t ASOF LEFT JOIN instruments i ON t.symbol = i.symbol AND t.trade_date >= i.valid_from
GROUP BY ALL
