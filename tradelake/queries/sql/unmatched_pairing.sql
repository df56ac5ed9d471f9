-- uses: counted_records
WITH trades AS (SELECT * FROM curated_trades ANTI JOIN clearing_records USING (trade_id)),
     records AS (SELECT * FROM counted_records ANTI JOIN curated_trades USING (trade_id))
SELECT t.trade_id, record_id, epoch_us(r.executed_at) - epoch_us(t.executed_at) AS gap_micros,
       (r.price - t.price)::DECIMAL(19, 6) AS price_diff
FROM trades t JOIN records r ON t.symbol = r.symbol AND upper(t.side) = upper(r.side) AND t.quantity = r.quantity
WHERE abs(price_diff) <= 0.01 AND abs(gap_micros) <= 60000000
QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY abs(gap_micros), record_id) = 1
    AND row_number() OVER (PARTITION BY record_id ORDER BY abs(gap_micros), t.trade_id) = 1
