-- Monthly class median against the same month a year earlier.
, m AS (SELECT year, month_num, job_class, quantile_cont(first_job_waiting_time, 0.5) AS median_wait
        FROM published_waits WHERE month_num IS NOT NULL GROUP BY ALL)
SELECT a.year, a.month_num, a.job_class, a.median_wait, b.median_wait AS prev_median_wait,
       CASE WHEN b.median_wait <> 0 THEN a.median_wait / b.median_wait END AS ratio
FROM m a JOIN m b ON b.year = a.year - 1 AND b.month_num = a.month_num AND b.job_class = a.job_class
