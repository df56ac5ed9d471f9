-- uses: valid
WITH timed AS (
    SELECT *, timezone('UTC', trade_date + INTERVAL '29 hours 30 minutes') AS reported_at FROM valid
), judged AS (
    SELECT *, standing = 1 AS is_final,
           ingested_at < reported_at AND NOT EXISTS (
               FROM valid o
               WHERE o.trade_id = v.trade_id AND o.standing < v.standing AND o.ingested_at < v.reported_at
           ) AS is_first
    FROM timed v
)
SELECT trade_date, desk, count(*) FILTER (is_first) AS first_count, count(*) FILTER (is_final) AS final_count,
       coalesce(sum(notional) FILTER (is_first), 0) AS first_notional,
       coalesce(sum(notional) FILTER (is_final), 0) AS final_notional,
       first_count <> final_count OR first_notional <> final_notional AS restated
FROM judged
WHERE is_first OR is_final
GROUP BY trade_date, desk
