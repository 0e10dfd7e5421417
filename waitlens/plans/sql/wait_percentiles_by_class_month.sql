-- Exact 50th, 90th and 99th percentiles per month and class.
SELECT year, month_num, job_class, quantile_cont(first_job_waiting_time, 0.5) AS p50,
       quantile_cont(first_job_waiting_time, 0.9) AS p90, quantile_cont(first_job_waiting_time, 0.99) AS p99,
       count(*) AS jobs
FROM published_waits WHERE month_num IS NOT NULL GROUP BY ALL
