-- Rolling 28-day median per queue and class (a plain range join), and the one before it.
{dated}
, r AS (SELECT qname, job_class, CAST(day_date AS DATE) AS d, first_job_waiting_time AS w FROM dated WHERE job_class IS NOT NULL),
k AS (SELECT DISTINCT qname, job_class, d FROM r),
m AS (
  SELECT k.qname, k.job_class, k.d AS day_date,
         quantile_cont(r.w, 0.5) FILTER (WHERE r.d > k.d - 28) AS median_wait,
         count(*) FILTER (WHERE r.d > k.d - 28) AS jobs,
         quantile_cont(r.w, 0.5) FILTER (WHERE r.d <= k.d - 28) AS prior_median
  FROM k JOIN r ON r.qname IS NOT DISTINCT FROM k.qname AND r.job_class = k.job_class AND r.d BETWEEN k.d - 55 AND k.d
  GROUP BY ALL)
SELECT *, median_wait / nullif(prior_median, 0) AS drift FROM m
