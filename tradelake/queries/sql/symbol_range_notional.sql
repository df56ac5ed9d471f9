SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', executed_at))) AS hour_start,
       count(*) AS trade_count, sum(notional) AS total_notional
FROM curated_trades
WHERE symbol IN ('QORVEN', 'ZELMAK', 'VUNDRI')
  AND executed_at >= TIMESTAMPTZ '2026-06-01 12:00:00Z' AND executed_at < TIMESTAMPTZ '2026-07-01 12:00:00Z'
GROUP BY ALL
