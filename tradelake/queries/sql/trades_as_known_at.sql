-- uses: valid
SELECT trade_id, version, symbol, side, quantity, price, executed_at, desk, final_version,
       final_version IS DISTINCT FROM version AS amended_since
FROM (SELECT *, max(version) OVER (PARTITION BY trade_id) AS final_version FROM valid)
WHERE ingested_at <= TIMESTAMPTZ '2026-07-15 00:00:00Z'
QUALIFY standing = min(standing) OVER (PARTITION BY trade_id)
