-- uses: dated
WITH days AS (
    SELECT desk, trade_date, count(*) AS n, sum(notional) AS notional, sum(price) AS prices FROM dated GROUP BY ALL
)
SELECT d.desk, d.trade_date, d.n AS trade_count, d.notional AS total_notional,
       sum(e.notional) FILTER (e.trade_date >= date_trunc('month', d.trade_date)) AS mtd_notional,
       sum(e.notional) FILTER (year(e.trade_date) = year(d.trade_date)) AS ytd_notional,
       sum(e.notional) FILTER (e.trade_date >= d.trade_date - 6) AS trailing_notional,
       (sum(e.prices) FILTER (year(e.trade_date) = year(d.trade_date)))::DOUBLE
           / sum(e.n) FILTER (year(e.trade_date) = year(d.trade_date)) AS ytd_avg_price,
       max(e.trade_date) FILTER (e.trade_date < d.trade_date) AS previous_date,
       d.notional - last(e.notional ORDER BY e.trade_date) FILTER (e.trade_date < d.trade_date) AS notional_change
FROM days d JOIN days e ON d.desk IS NOT DISTINCT FROM e.desk AND e.trade_date <= d.trade_date
GROUP BY d.desk, d.trade_date, d.n, d.notional
