WITH newest AS (
    SELECT * FROM instruments QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY valid_from DESC) = 1
), verdicts AS (
    SELECT desk, i.symbol IS NOT NULL AS known_symbol,
           coalesce(lot_size > 0 AND quantity % nullif(lot_size, 0) = 0, false) AS round_lot,
           hour(timezone('UTC', executed_at)) BETWEEN 9 AND 16 AS trading_hours,
           coalesce(desk, '') <> '' AS desk_present,
           known_symbol::INT + round_lot::INT + trading_hours::INT + desk_present::INT AS rules_passed
    FROM staged_trades s LEFT JOIN newest i ON s.symbol = i.symbol
)
SELECT desk, rule_name, count(*) AS checked_count, count(*) FILTER (NOT passed) AS failed_count,
       count(*) FILTER (NOT passed AND rules_passed = 3) AS only_failure_count
FROM verdicts UNPIVOT (passed FOR rule_name IN (known_symbol, round_lot, trading_hours, desk_present))
GROUP BY ALL
