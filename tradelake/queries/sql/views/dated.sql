-- The curated trades with their UTC date and month.
SELECT *, timezone('UTC', executed_at)::DATE AS trade_date,
       date_trunc('month', timezone('UTC', executed_at))::DATE AS trade_month
FROM curated_trades
