-- uses: dated
WITH grid AS (
    SELECT side, unnest(generate_series((SELECT min(trade_date) FROM dated), (SELECT max(trade_date) FROM dated),
                                        INTERVAL 1 DAY))::DATE AS trade_date
    FROM (SELECT DISTINCT side FROM dated)
)
SELECT trade_date AS calendar_date, side, year(trade_date)::INTEGER AS year_no,
       quarter(trade_date)::INTEGER AS quarter_no, month(trade_date)::INTEGER AS month_no,
       isodow(trade_date)::INTEGER AS weekday_no, count(trade_id) AS trade_count,
       coalesce(sum(notional), 0) AS total_notional, count(DISTINCT symbol) AS symbol_count,
       count(DISTINCT [desk]) FILTER (trade_id IS NOT NULL) AS desk_count
FROM grid LEFT JOIN dated USING (trade_date, side)
GROUP BY trade_date, side
