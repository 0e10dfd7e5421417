-- Records whose first-job decision from the records logged so far differs from the final one
-- (brute force: every pair of records within a group).
, ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY acct_year, owner, job_class
      ORDER BY ux_end_time, ux_submission_time, ux_start_time, job_number, task_number,
               qname NULLS FIRST, options NULLS FIRST, slots NULLS FIRST, granted_pe NULLS FIRST,
               logged_at) AS rn
  FROM examined),
decided AS (
  SELECT x.acct_year, x.job_class, x.rn, x.ux_submission_time AS s,
         max(y.ux_end_time) AS final_max,
         max(y.ux_end_time) FILTER (WHERE y.logged_at <= x.logged_at) AS early_max
  FROM ranked x LEFT JOIN ranked y
    ON y.acct_year = x.acct_year AND y.owner = x.owner AND y.job_class = x.job_class AND y.rn < x.rn
  GROUP BY x.acct_year, x.owner, x.job_class, x.rn, x.ux_submission_time)
SELECT acct_year, job_class, count(*) AS examined,
       count(*) FILTER (WHERE (s > greatest(coalesce(early_max, 0), 0)) <> (s > greatest(coalesce(final_max, 0), 0))) AS revised
FROM decided GROUP BY ALL
