-- uses: valid
WITH candidates AS (
    SELECT * FROM valid QUALIFY standing = min(standing) OVER (PARTITION BY trade_id, ingest_date)
), offers AS (
    SELECT *, NULL::DATE AS ingest_date FROM curated_trades
    UNION ALL
    SELECT trade_id, version, symbol, side, quantity, price, round(notional, 6)::DECIMAL(28, 6),
           date_trunc('millisecond', executed_at), desk,
           timezone('UTC', ingest_date + INTERVAL '29 hours 30 minutes'), ingest_date
    FROM candidates
    WHERE fits
)
SELECT * EXCLUDE (ingest_date) FROM offers
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version DESC, ingest_date NULLS FIRST) = 1
