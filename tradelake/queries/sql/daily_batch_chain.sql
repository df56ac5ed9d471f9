-- uses: messages=landed_messages, loaded, counted_records
SELECT timezone('UTC', t.executed_at)::DATE AS trade_date, desk, count(*) AS trade_count,
       sum(notional) AS total_notional, count(*) FILTER (is_loaded) AS loaded_count,
       count(record_id) - count(*) FILTER (t.symbol = r.symbol AND upper(t.side) = upper(r.side)
                                           AND t.quantity = r.quantity AND abs(t.price - r.price) <= 0.01)
           AS break_count,
       count(*) - count(record_id) AS missing_count
FROM loaded t LEFT JOIN counted_records r ON t.trade_id = r.trade_id
GROUP BY ALL
