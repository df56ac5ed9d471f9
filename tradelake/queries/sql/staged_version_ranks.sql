-- uses: ranked_staging
SELECT * FROM ranked_staging
