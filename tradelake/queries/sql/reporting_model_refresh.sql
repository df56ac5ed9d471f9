-- uses: dated, latest_runs
WITH load AS (SELECT run_id FROM latest_runs WHERE job_name = 'CORE_PUBLISH_TRADES' AND status = 'Succeeded')
SELECT trade_date, desk, side, count(*) AS trade_count, sum(notional) AS total_notional,
       sum(price)::DOUBLE / count(*) AS avg_price, (FROM load) AS load_run_id
FROM dated
WHERE EXISTS (FROM load)
GROUP BY trade_date, desk, side
