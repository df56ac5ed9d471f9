-- uses: fit
-- Curated after the fit trades are merged into it.
SELECT *, updated_at IS NULL AS is_loaded FROM (FROM curated_trades UNION ALL BY NAME FROM fit)
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version DESC, is_loaded) = 1
