-- uses: reconciled
SELECT desk, status,
       CASE WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_bucket,
       count(*) AS open_count, sum(notional) AS open_notional, max(age)::INTEGER AS oldest_days,
       first(trade_id ORDER BY notional DESC, trade_id) AS largest_trade_id
FROM (SELECT *, DATE '2026-07-04' - trade_date AS age FROM reconciled WHERE status <> 'matched')
GROUP BY ALL
