-- uses: dated, counted_records
SELECT t.*, CASE WHEN r.record_id IS NULL THEN 'missing_in_clearing'
                 WHEN t.symbol = r.symbol AND upper(t.side) = upper(r.side) AND t.quantity = r.quantity
                      AND abs(t.price - r.price) <= 0.01 THEN 'matched'
                 ELSE 'break' END AS status
FROM dated t LEFT JOIN counted_records r ON t.trade_id = r.trade_id
