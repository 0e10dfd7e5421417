-- Overview bar chart: median of per-row minutes rounded half up to two places.
{selection}
, r AS (
  SELECT year, month_num, CASE WHEN job_class = '1-p' THEN '1-P' ELSE job_class END AS job_class,
         floor((first_job_waiting_time * 200 + 60) / 120) AS hundredths
  FROM sel WHERE page = 'overview' AND queue_mode = 'all' AND job_class IS NOT NULL),
m AS (SELECT year, month_num, job_class, quantile_cont(hundredths, 0.5) AS mh, count(*) AS jobs FROM r GROUP BY ALL)
SELECT year, month_num, job_class, mh / 100.0 AS median_minutes,
       CASE WHEN mh = 0 THEN '0' ELSE printf('%.1f', floor((2 * mh + 10) / 20) / 10.0) END AS median_text, jobs
FROM m
