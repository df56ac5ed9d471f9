SELECT trade_id, desk, notional, executed_at + INTERVAL 24 HOURS AS deadline
FROM curated_trades t
WHERE deadline < (SELECT max(received_at) FROM clearing_records)
  AND NOT EXISTS (FROM clearing_records r
                  WHERE r.trade_id = t.trade_id
                    AND abs(epoch_us(r.received_at) - epoch_us(t.executed_at)) <= 86400000000)
