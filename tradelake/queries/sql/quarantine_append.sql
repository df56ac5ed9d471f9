-- uses: typed
SELECT raw.trade_id, raw.version, raw.symbol, raw.side, raw.quantity, raw.price, raw.executed_at, raw.desk,
       source_file, ingest_date AS batch_date, reasons
FROM typed
WHERE len(reasons) > 0
