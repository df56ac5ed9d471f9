-- uses: dated
WITH judged AS (
    SELECT t.trade_id, trade_month, desk, record_id, epoch_us(received_at) AS received,
           coalesce(t.symbol = r.symbol AND upper(t.side) = upper(r.side) AND t.quantity = r.quantity
                    AND abs(t.price - r.price) <= 0.01, false) AS agrees
    FROM dated t JOIN clearing_records r ON t.trade_id = r.trade_id
), trades AS (
    SELECT trade_id, trade_month, desk, count(DISTINCT record_id) AS records,
           arg_min(agrees, record_id) AS agreed_at_first, arg_max(agrees, record_id) AS agrees_now,
           (arg_max(received, record_id) - arg_min(received, record_id)) / 1e6 AS wait
    FROM judged
    GROUP BY ALL
)
SELECT trade_month, desk, count(*) AS cleared_count, count(*) FILTER (records > 1) AS corrected_count,
       count(*) FILTER (agrees_now AND NOT agreed_at_first) AS fixed_count,
       count(*) FILTER (agreed_at_first AND NOT agrees_now) AS spoiled_count,
       count(*) FILTER (NOT agrees_now) AS break_count,
       max(wait) FILTER (agrees_now AND NOT agreed_at_first) AS slowest_fix_seconds
FROM trades
GROUP BY ALL
