-- uses: silver
SELECT trade_id, CASE WHEN s.version = c.version THEN 'same_version_differs' ELSE 'curated_ahead' END AS drift,
       s.version AS silver_version, c.version AS curated_version,
       list_filter([
           CASE WHEN s.symbol IS DISTINCT FROM c.symbol THEN 'symbol' END,
           CASE WHEN s.side <> c.side THEN 'side' END,
           CASE WHEN s.quantity <> c.quantity THEN 'quantity' END,
           CASE WHEN s.price <> c.price THEN 'price' END,
           CASE WHEN date_trunc('millisecond', s.executed_at) <> date_trunc('millisecond', c.executed_at)
                THEN 'executed_at' END,
           CASE WHEN s.desk IS DISTINCT FROM c.desk THEN 'desk' END
       ], lambda name: name IS NOT NULL) AS differing_fields
FROM silver s JOIN curated_trades c USING (trade_id)
WHERE s.version IS NULL OR c.version > s.version OR (c.version = s.version AND len(differing_fields) > 0)
