-- uses: counted_records
WITH pairs AS (
    SELECT coalesce(t.trade_id, r.trade_id) AS trade_id, record_id, t.trade_id IS NOT NULL AS has_trade,
           list_filter([
               CASE WHEN t.symbol IS DISTINCT FROM r.symbol THEN 'symbol' END,
               CASE WHEN upper(t.side) IS DISTINCT FROM upper(r.side) THEN 'side' END,
               CASE WHEN t.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END,
               CASE WHEN r.price IS NULL OR abs(t.price - r.price) > 0.01 THEN 'price' END
           ], lambda name: name IS NOT NULL AND t.trade_id = r.trade_id) AS differing_fields,
           r.quantity::DECIMAL(19, 4) - t.quantity AS quantity_diff, r.price::DECIMAL(19, 6) - t.price AS price_diff
    FROM curated_trades t FULL JOIN counted_records r ON t.trade_id = r.trade_id
)
SELECT trade_id, record_id,
       CASE WHEN record_id IS NULL THEN 'missing_in_clearing' WHEN NOT has_trade THEN 'missing_in_trades'
            WHEN len(differing_fields) > 0 THEN 'break' ELSE 'matched' END AS status,
       differing_fields, quantity_diff::DECIMAL(19, 4) AS quantity_diff, price_diff::DECIMAL(19, 6) AS price_diff
FROM pairs
