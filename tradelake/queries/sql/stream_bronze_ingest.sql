-- uses: landed
SELECT file_name AS source_file, count(*) AS row_count, count(*) - count(document) AS corrupt_count,
       count(document) - count(document ->> 'trade_id') AS no_id_count,
       count(DISTINCT document ->> 'trade_id') AS trade_count
FROM landed
GROUP BY ALL
