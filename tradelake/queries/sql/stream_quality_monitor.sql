-- uses: typed
SELECT period_start, count(*) AS row_count, count(*) FILTER (len(reasons) > 0) AS rejected_count,
       rejected_count / row_count AS reject_rate, rejected_count * 20 > row_count AS alert
FROM (SELECT reasons,
             to_timestamp((epoch_us(ingested_at) // 21600000000 - unnest([0, 1, 2, 3])) * 21600) AS period_start
      FROM typed)
GROUP BY period_start
