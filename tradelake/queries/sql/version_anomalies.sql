-- uses: valid
WITH versions AS (
    SELECT trade_id, version, min(ingested_at) AS known_from,
           count(DISTINCT (symbol, side, quantity, price, executed_at, desk)) AS variants
    FROM valid
    WHERE version >= 1
    GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (FROM versions o WHERE o.trade_id = v.trade_id AND o.version > v.version
                                        AND o.known_from < v.known_from) AS late
    FROM versions v
)
SELECT trade_id, max(version) AS max_version, max(version) - count(*) AS missing_versions,
       count(*) FILTER (variants > 1) AS conflicting_versions, count(*) FILTER (late) AS late_versions
FROM judged
GROUP BY trade_id
HAVING missing_versions > 0 OR conflicting_versions > 0 OR late_versions > 0
