-- uses: messages=landed_messages, loaded
WITH layers(layer, row_count, total_notional) AS (
    SELECT 'bronze', count(*), NULL FROM typed
    UNION ALL SELECT 'quarantine', count(*), NULL FROM typed WHERE len(reasons) > 0
    UNION ALL SELECT 'silver', count(*), coalesce(sum(notional), 0) FROM silver
    UNION ALL SELECT 'gold', count(DISTINCT (trade_date, symbol, desk, side)), coalesce(sum(notional), 0)
              FROM silver
    UNION ALL SELECT 'held_back', count(*), coalesce(sum(notional), 0) FROM silver WHERE NOT fits
    UNION ALL SELECT 'staged', count(*), coalesce(sum(notional), 0)::DECIMAL(38, 10) FROM fit
    UNION ALL SELECT 'merged', count(*), coalesce(sum(notional), 0)::DECIMAL(38, 10) FROM loaded WHERE is_loaded
    UNION ALL SELECT 'curated', count(*), coalesce(sum(notional), 0)::DECIMAL(38, 10) FROM loaded
)
SELECT * FROM layers
