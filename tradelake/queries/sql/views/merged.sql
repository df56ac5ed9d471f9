-- uses: acting
SELECT * FROM curated_trades ANTI JOIN acting USING (trade_id)
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '2026-09-01 00:00:00Z' AS updated_at FROM acting
