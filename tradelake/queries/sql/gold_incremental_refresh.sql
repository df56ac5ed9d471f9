-- uses: acting, merged
WITH affected AS (
    SELECT timezone('UTC', executed_at)::DATE FROM acting
    UNION
    SELECT timezone('UTC', executed_at)::DATE FROM curated_trades SEMI JOIN acting USING (trade_id)
), gold AS (
    SELECT timezone('UTC', executed_at)::DATE AS trade_date, symbol, desk, side, count(*) AS trade_count,
           sum(quantity)::DECIMAL(28, 4) AS total_quantity,
           sum(quantity::DECIMAL(19, 4) * price) AS total_notional, sum(price)::DOUBLE / count(*) AS avg_price
    FROM merged
    GROUP BY ALL
)
SELECT *, trade_date IN (FROM affected) AS refreshed FROM gold
