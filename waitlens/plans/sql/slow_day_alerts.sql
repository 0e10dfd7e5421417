-- Days far above the class's daily medians of the previous 28 days.
{dated}
, b AS (
  SELECT d.job_class, d.day_date, d.median_wait AS daily_median, d.jobs,
         (SELECT quantile_cont(p.median_wait, 0.5) FROM daily p WHERE p.job_class = d.job_class
            AND p.day_date BETWEEN d.day_date - 28 AND d.day_date - 1) AS base_median,
         (SELECT count(*) FROM daily p WHERE p.job_class = d.job_class
            AND p.day_date BETWEEN d.day_date - 28 AND d.day_date - 1) AS n_days
  FROM daily d)
SELECT job_class, day_date, daily_median, base_median, jobs FROM b WHERE n_days >= 7 AND daily_median > 3 * base_median
