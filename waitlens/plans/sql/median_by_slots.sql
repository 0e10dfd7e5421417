-- Median wait by exact core count, per year and class.
SELECT year, job_class, slots, count(*) AS jobs, quantile_cont(first_job_waiting_time, 0.5) AS median_wait
FROM published_waits GROUP BY ALL
