-- uses: typed
WITH copies AS (
    SELECT *, row_number() OVER (
                  PARTITION BY raw.trade_id, raw.version, raw.symbol, raw.side, raw.quantity, raw.price,
                               raw.executed_at, raw.desk
                  ORDER BY ingested_at, source_file) AS copy_no
    FROM typed
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (len(reasons) > 0) AS rejected_count,
       rejected_count / row_count AS reject_rate,
       count(*) FILTER ('missing_trade_id' IN reasons) AS missing_trade_id,
       count(*) FILTER ('bad_executed_at' IN reasons) AS bad_executed_at,
       count(*) FILTER ('bad_quantity' IN reasons) AS bad_quantity,
       count(*) FILTER ('bad_price' IN reasons) AS bad_price,
       count(*) FILTER ('bad_side' IN reasons) AS bad_side,
       count(*) FILTER (copy_no > 1) AS resent_count
FROM copies
GROUP BY source_file
