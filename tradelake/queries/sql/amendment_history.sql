-- uses: valid
WITH versions AS (
    SELECT trade_id, version, symbol, side, quantity, price, executed_at, desk,
           min(ingested_at) OVER (PARTITION BY trade_id, version) AS known_from
    FROM valid
    WHERE version IS NOT NULL
    QUALIFY standing = min(standing) OVER (PARTITION BY trade_id, version)
), linked AS (
    SELECT *,
           (SELECT min(known_from) FROM versions o
            WHERE o.trade_id = v.trade_id AND o.version > v.version) AS superseded_at,
           (SELECT max(version) FROM versions o
            WHERE o.trade_id = v.trade_id AND o.version < v.version) AS previous_version
    FROM versions v
)
SELECT v.*, list_filter([
           CASE WHEN v.symbol IS DISTINCT FROM p.symbol THEN 'symbol' END,
           CASE WHEN v.side <> p.side THEN 'side' END,
           CASE WHEN v.quantity <> p.quantity THEN 'quantity' END,
           CASE WHEN v.price <> p.price THEN 'price' END,
           CASE WHEN v.executed_at <> p.executed_at THEN 'executed_at' END,
           CASE WHEN v.desk IS DISTINCT FROM p.desk THEN 'desk' END
       ], lambda name: name IS NOT NULL AND p.version IS NOT NULL) AS changed_fields
FROM linked v LEFT JOIN versions p ON p.trade_id = v.trade_id AND p.version = v.previous_version
