-- Median and mean wait per month, class and queue.
SELECT year, month_num, job_class, qname, count(*) AS jobs, quantile_cont(first_job_waiting_time, 0.5) AS median_wait,
       avg(first_job_waiting_time) AS mean_wait
FROM published_waits WHERE month_num IS NOT NULL GROUP BY ALL
