-- uses: acting
SELECT trade_id, CASE WHEN c.version IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.version, c.version AS previous_version,
       list_filter([
           CASE WHEN s.symbol <> c.symbol THEN 'symbol' END,
           CASE WHEN s.side <> c.side THEN 'side' END,
           CASE WHEN s.quantity <> c.quantity THEN 'quantity' END,
           CASE WHEN s.price <> c.price THEN 'price' END,
           CASE WHEN s.executed_at <> c.executed_at THEN 'executed_at' END,
           CASE WHEN c.version IS NOT NULL AND s.desk IS DISTINCT FROM c.desk THEN 'desk' END
       ], lambda name: name IS NOT NULL) AS changed_fields,
       s.notional - coalesce(c.notional, 0) AS notional_change
FROM acting s LEFT JOIN curated_trades c USING (trade_id)
