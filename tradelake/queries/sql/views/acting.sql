-- uses: ranked_staging
-- The staged rows that a merge writes.
SELECT s.* EXCLUDE (version_rank, staged_count)
FROM ranked_staging s LEFT JOIN curated_trades c ON s.trade_id = c.trade_id
WHERE version_rank = 1 AND (c.trade_id IS NULL OR s.version > c.version)
