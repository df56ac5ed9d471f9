-- uses: counted_records
WITH trades AS (
    SELECT * FROM (FROM curated_trades UNION ALL BY NAME FROM staged_trades)
    QUALIFY row_number() OVER (
        PARTITION BY trade_id
        ORDER BY version DESC, updated_at NULLS LAST, symbol DESC, side DESC, quantity DESC, price DESC) = 1
)
SELECT trade_id,
       CASE WHEN version IS NULL THEN 'missing_in_trades' WHEN record_id IS NULL THEN 'missing_in_clearing'
            ELSE 'break' END AS status,
       version, record_id
FROM trades t FULL JOIN (FROM counted_records WHERE trade_id IS NOT NULL) r USING (trade_id)
WHERE (t.symbol = r.symbol AND upper(t.side) = upper(r.side) AND t.quantity = r.quantity
       AND abs(t.price - r.price) <= 0.01) IS NOT TRUE
