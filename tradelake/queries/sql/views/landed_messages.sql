-- uses: landed
-- The landing lines as raw messages. Numbers with a fraction are quoted first, so that they keep their digits.
WITH quoted AS (
    SELECT *, regexp_replace(document, '(\w"\s*:\s*)(-?\d+\.\d+)(\s*[,}])', '\1"\2"\3', 'g') AS message FROM landed
)
SELECT message ->> 'trade_id' AS trade_id, message ->> 'version' AS version, message ->> 'symbol' AS symbol,
       message ->> 'side' AS side, message ->> 'quantity' AS quantity, message ->> 'price' AS price,
       message ->> 'executed_at' AS executed_at, message ->> 'desk' AS desk, arrived_at AS ingested_at,
       file_name AS source_file
FROM quoted
