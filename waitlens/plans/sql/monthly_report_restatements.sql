-- Monthly figures from the records logged by the month's end, against those from all records.
, months AS (SELECT DISTINCT date_trunc('month', submit_date) AS m FROM examined),
v AS (
  SELECT m.m, e.*, max(ux_end_time) OVER (
      PARTITION BY m.m, acct_year, owner, job_class
      ORDER BY ux_end_time, ux_submission_time, ux_start_time, job_number, task_number,
               qname NULLS FIRST, options NULLS FIRST, slots NULLS FIRST, granted_pe NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM months m JOIN examined e ON e.acct_year = year(m.m) AND epoch(e.logged_at) < epoch(m.m + INTERVAL 1 MONTH)),
early AS (
  SELECT m, job_class, ux_start_time - ux_submission_time AS w FROM v
  WHERE date_trunc('month', submit_date) = m AND ux_submission_time > greatest(coalesce(p, 0), 0) AND ux_start_time >= ux_submission_time),
a AS (SELECT m, job_class, count(*) AS n, quantile_cont(w, 0.5) AS med FROM early GROUP BY ALL),
b AS (SELECT date_trunc('month', submit_date) AS m, job_class, count(*) AS n, quantile_cont(first_job_waiting_time, 0.5) AS med FROM first_rows GROUP BY ALL)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month_num, job_class,
       coalesce(a.n, 0) AS early_jobs, a.med AS early_median, coalesce(b.n, 0) AS final_jobs, b.med AS final_median, b.med - a.med AS change
FROM a FULL JOIN b USING (m, job_class)
