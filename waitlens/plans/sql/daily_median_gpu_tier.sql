-- Median GPU minutes per day and GPU tier.
{selection}
SELECT year, month_num, queue_mode, day,
       CASE WHEN starts_with(job_type, 'GPU = 1') THEN 'GPU = 1' ELSE 'GPU > 1' END AS gpu_tier,
       quantile_cont(first_job_waiting_time, 0.5) / 60.0 AS median_minutes, count(*) AS jobs
FROM sel WHERE page = 'gpu' AND day IS NOT NULL GROUP BY ALL
