-- uses: messages
-- Every message, typed, beside its raw values.
WITH fields AS (
    SELECT raw, trade_id, symbol, upper(side) AS side, desk, ingested_at, source_file,
           CASE WHEN regexp_full_match(version, ' *[-+.\deE]+ *')
                THEN TRY_CAST(trunc(TRY_CAST(version AS DECIMAL(18, 8))) AS INTEGER) END AS version,
           CASE WHEN regexp_full_match(quantity, ' *[-+.\deE]+ *')
                THEN TRY_CAST(quantity AS DECIMAL(18, 4)) END AS quantity,
           CASE WHEN regexp_full_match(price, ' *[-+.\deE]+ *')
                THEN TRY_CAST(price AS DECIMAL(18, 6)) END AS price,
           CASE WHEN regexp_full_match(executed_at, ' *\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+) *')
                THEN TRY_CAST(trim(executed_at) AS TIMESTAMPTZ)
                WHEN regexp_full_match(executed_at, ' *\d{4}-\d\d-\d\d([T ][\d:.]+)? *')
                THEN timezone('UTC', TRY_CAST(trim(executed_at) AS TIMESTAMP)) END AS executed_at
    FROM messages raw
)
SELECT *, timezone('UTC', ingested_at)::DATE AS ingest_date, timezone('UTC', executed_at)::DATE AS trade_date,
       quantity::DECIMAL(19, 4) * price AS notional,
       list_filter([
           CASE WHEN trade_id IS NULL THEN 'missing_trade_id' END,
           CASE WHEN executed_at IS NULL THEN 'bad_executed_at' END,
           CASE WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' END,
           CASE WHEN coalesce(price, 0) <= 0 THEN 'bad_price' END,
           CASE WHEN coalesce(side, '') NOT IN ('BUY', 'SELL') THEN 'bad_side' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM fields
