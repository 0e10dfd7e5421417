-- Summary cards per month, page and queue mode.
{selection}
SELECT g.year, g.month_num, g.page, g.queue_mode, count(s.first_job_waiting_time) AS jobs,
       CASE WHEN min(s.first_job_waiting_time) < 0 THEN 0 ELSE min(s.first_job_waiting_time) END / 60.0 AS min_minutes,
       max(s.first_job_waiting_time) / 60.0 AS max_minutes,
       CAST(sum(s.first_job_waiting_time) AS DOUBLE) / count(s.first_job_waiting_time) / 60.0 AS mean_minutes,
       quantile_cont(s.first_job_waiting_time, 0.5) / 60.0 AS median_minutes
FROM grid g LEFT JOIN sel s USING (year, month_num, page, queue_mode)
GROUP BY ALL
