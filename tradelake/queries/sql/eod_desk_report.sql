-- uses: reconciled
SELECT trade_date, desk, count(*) AS trade_count, sum(notional) AS total_notional,
       sum(price)::DOUBLE / count(*) AS avg_price, count(*) FILTER (status = 'matched') AS matched_count,
       count(*) FILTER (status = 'break') AS break_count,
       count(*) FILTER (status = 'missing_in_clearing') AS missing_count,
       coalesce(sum(notional) FILTER (status <> 'matched'), 0) AS open_notional
FROM reconciled
GROUP BY ALL
