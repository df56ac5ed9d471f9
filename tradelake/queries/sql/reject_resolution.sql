-- uses: typed
SELECT trade_id, count(*) FILTER (len(reasons) > 0) AS rejected_count,
       min(ingested_at) FILTER (len(reasons) > 0) AS first_rejected_at,
       max(version) FILTER (len(reasons) > 0) AS rejected_version,
       max(version) FILTER (len(reasons) = 0) AS current_version,
       CASE WHEN rejected_count = count(*) THEN 'never_valid'
            WHEN max(version) IS DISTINCT FROM current_version THEN 'amendment_lost'
            ELSE 'superseded' END AS outcome
FROM typed
WHERE trade_id IS NOT NULL
GROUP BY trade_id
HAVING rejected_count > 0
