WITH present AS (
    SELECT trade_id[2:9] AS id_day, trade_id[11:]::BIGINT AS number, min(ingested_at) AS first_seen
    FROM bronze_trades
    WHERE regexp_full_match(trade_id, 'T[0-9]{8}-[0-9]{1,18}')
    GROUP BY ALL
)
SELECT id_day, lag(number) OVER day + 1 AS first_missing, number - 1 AS last_missing,
       number - first_missing AS missing_count,
       min(first_seen) OVER (day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS overtaken_at
FROM present
WINDOW day AS (PARTITION BY id_day ORDER BY number)
QUALIFY missing_count > 0
