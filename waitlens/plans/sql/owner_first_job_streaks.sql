-- Runs of first jobs with no other record of the owner and class between them.
, d AS (SELECT DISTINCT * FROM examined),
o AS (
  SELECT *, row_number() OVER g AS n, max(ux_end_time) OVER (g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM d
  WINDOW g AS (PARTITION BY acct_year, owner, job_class
      ORDER BY ux_end_time, ux_submission_time, ux_start_time, job_number, task_number,
               qname NULLS FIRST, options NULLS FIRST, slots NULLS FIRST, granted_pe NULLS FIRST)),
f AS (SELECT *, ux_submission_time > greatest(coalesce(p, 0), 0) AS first FROM o),
s AS (SELECT *, sum(CASE WHEN first THEN 0 ELSE 1 END) OVER (PARTITION BY acct_year, owner, job_class ORDER BY n) AS after FROM f)
SELECT owner, job_class, acct_year AS year, row_number() OVER (PARTITION BY acct_year, owner, job_class ORDER BY after) AS streak,
       count(*) AS jobs, quantile_cont(ux_start_time - ux_submission_time, 0.5) AS median_wait,
       min(ux_submission_time) AS first_submit, max(ux_end_time) AS last_end
FROM s WHERE first AND ux_start_time >= ux_submission_time GROUP BY acct_year, owner, job_class, after
