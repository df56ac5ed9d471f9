-- uses: typed
WITH offered AS (
    SELECT trade_id, version, list_filter([
               CASE WHEN length(desk) > 48 THEN 'desk' END,
               CASE WHEN executed_at IS NULL THEN 'executed_at' END,
               CASE WHEN amount IS NULL THEN 'notional' END,
               CASE WHEN price IS NULL THEN 'price' END,
               CASE WHEN quantity IS NULL THEN 'quantity' END,
               CASE WHEN side IS NULL OR length(side) > 4 THEN 'side' END,
               CASE WHEN symbol IS NULL OR length(symbol) > 24 THEN 'symbol' END,
               CASE WHEN trade_id IS NULL OR length(trade_id) > 64 THEN 'trade_id' END,
               CASE WHEN version IS NULL THEN 'version' END
           ], lambda name: name IS NOT NULL) AS faults, amount,
           row_number() OVER (
               PARTITION BY trade_id
               ORDER BY version DESC, symbol DESC, side DESC, quantity DESC, price DESC) AS standing
    FROM (SELECT *, TRY_CAST(round(notional, 6) AS DECIMAL(28, 6)) AS amount FROM typed)
), trades AS (
    SELECT trade_id, count(*) AS offered_count, count(*) FILTER (len(faults) > 0) AS held_count,
           list_sort(list_distinct(flatten(list(faults)))) AS held_columns,
           max(version) FILTER (len(faults) = 0) AS best, arg_min(amount, standing) FILTER (len(faults) = 0) AS amount
    FROM offered
    GROUP BY ALL
)
SELECT trade_id, offered_count, held_count, held_columns,
       CASE WHEN best IS NULL THEN 'refused' WHEN c.version IS NULL THEN 'inserted'
            WHEN best > c.version THEN 'updated' ELSE 'stale' END AS outcome,
       greatest(best, c.version) AS version,
       CASE WHEN outcome IN ('inserted', 'updated') THEN amount ELSE c.notional END AS notional
FROM trades LEFT JOIN curated_trades c USING (trade_id)
