-- The last clearing record of each trade, and every record without a trade id.
SELECT DISTINCT * FROM clearing_records
QUALIFY trade_id IS NULL OR record_id = max(record_id) OVER (PARTITION BY trade_id)
