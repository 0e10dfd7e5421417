-- Share of first jobs started within fixed thresholds.
SELECT year, month_num, job_class, count(*) AS jobs,
  avg(CASE WHEN first_job_waiting_time <= 60 THEN 1.0 ELSE 0.0 END) AS within_1m,
  avg(CASE WHEN first_job_waiting_time <= 300 THEN 1.0 ELSE 0.0 END) AS within_5m,
  avg(CASE WHEN first_job_waiting_time <= 900 THEN 1.0 ELSE 0.0 END) AS within_15m,
  avg(CASE WHEN first_job_waiting_time <= 3600 THEN 1.0 ELSE 0.0 END) AS within_1h,
  avg(CASE WHEN first_job_waiting_time <= 14400 THEN 1.0 ELSE 0.0 END) AS within_4h,
  avg(CASE WHEN first_job_waiting_time <= 86400 THEN 1.0 ELSE 0.0 END) AS within_24h
FROM published_waits WHERE month_num IS NOT NULL GROUP BY ALL
