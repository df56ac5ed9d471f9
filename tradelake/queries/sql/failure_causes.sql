-- uses: failures
SELECT trim(regexp_replace(lower(regexp_split_to_array(error_message, '[\r\n]')[1]), '[0-9]+', '#', 'g'), ' ') AS cause,
       count(*) AS failure_count, count(DISTINCT run_id) AS run_count, count(DISTINCT job_name) AS job_count,
       count(next_status) AS retried_count, count(*) FILTER (next_status = 'Succeeded') AS cured_count,
       sum(greatest(epoch_us(completed_at) - epoch_us(started_at), 0)) / 1e6 AS lost_seconds,
       min(started_at) AS first_seen_at, max(started_at) AS last_seen_at
FROM failures
GROUP BY ALL
