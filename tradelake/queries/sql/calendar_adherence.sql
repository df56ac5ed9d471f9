-- uses: jobs, runs
WITH ran AS (
    SELECT DISTINCT job_name, timezone('UTC', coalesce(started_at, completed_at))::DATE AS day FROM runs
), days AS (
    SELECT unnest(range(min(day) + 1, max(day), INTERVAL 1 DAY))::DATE AS day FROM ran
), due AS (
    SELECT DISTINCT calendar, day FROM job_calendars JOIN days ON day = due_date
), compared AS (
    SELECT job_name, count(has_run) AS run_days, count(is_due) AS due_days,
           count(*) FILTER (has_run IS NULL) AS missed_days, count(*) FILTER (is_due IS NULL) AS off_calendar_days
    FROM (SELECT job_name, day, true AS is_due FROM jobs JOIN due USING (calendar))
    FULL JOIN (SELECT *, true AS has_run FROM ran SEMI JOIN days USING (day)) USING (job_name, day)
    GROUP BY ALL
)
SELECT job_name, calendar, listed IS NOT NULL AS calendar_known,
       coalesce(run_days, 0) AS run_days, CASE WHEN calendar_known THEN coalesce(due_days, 0) END AS due_days,
       CASE WHEN calendar_known THEN coalesce(missed_days, 0) END AS missed_days,
       CASE WHEN calendar_known THEN coalesce(off_calendar_days, 0) END AS off_calendar_days
FROM jobs
LEFT JOIN compared USING (job_name)
LEFT JOIN (SELECT DISTINCT calendar, true AS listed FROM job_calendars) USING (calendar)
