-- Monthly class report: min, max, mean, exact median and count per month and class,
-- with a row for every class of every month present.
, periods AS (SELECT DISTINCT year, month_num FROM published_waits WHERE month_num IS NOT NULL),
classes AS (SELECT * FROM (VALUES ('GPU', 'GPU'), ('MPI', 'MPI'), ('OMP', 'OMP'), ('1-p', 'OneP')) t(job_class, report_class)),
stats AS (
  SELECT year, month_num, job_class, min(first_job_waiting_time) AS min_wait,
         max(first_job_waiting_time) AS max_wait,
         CAST(sum(first_job_waiting_time) AS DOUBLE) / count(*) AS mean_wait,
         quantile_cont(first_job_waiting_time, 0.5) AS median_wait, count(*) AS jobs
  FROM published_waits WHERE month_num IS NOT NULL GROUP BY ALL)
SELECT p.year,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][p.month_num] AS month,
       c.report_class AS job_class, s.min_wait, s.max_wait, s.mean_wait, s.median_wait,
       coalesce(s.jobs, 0) AS jobs
FROM periods p CROSS JOIN classes c
LEFT JOIN stats s ON s.year = p.year AND s.month_num = p.month_num AND s.job_class = c.job_class
