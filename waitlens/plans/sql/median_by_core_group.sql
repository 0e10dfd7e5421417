-- Median OMP minutes per first-matching core group.
{selection}
{groups}
, labelled AS (
  SELECT s.*, coalesce((SELECT cpu_group FROM core_groups g WHERE s.slots BETWEEN g.lo AND g.hi ORDER BY group_order LIMIT 1), 'other') AS cpu_group,
         coalesce((SELECT group_order FROM core_groups g WHERE s.slots BETWEEN g.lo AND g.hi ORDER BY group_order LIMIT 1), 9) AS group_order
  FROM sel s WHERE page = 'omp')
SELECT year, month_num, queue_mode, cpu_group, CAST(group_order AS INTEGER) AS group_order,
       quantile_cont(first_job_waiting_time, 0.5) / 60.0 AS median_minutes, count(*) AS jobs
FROM labelled GROUP BY ALL
