-- Jobs and median minutes per first-matching core group of every answerable OMP request.
{selection}
{requests}
{groups}
, ok AS (SELECT * FROM validated WHERE status = 'ok' AND page = 'omp'),
picked AS (
  SELECT o.request_id, s.first_job_waiting_time AS w,
         coalesce((SELECT cpu_group FROM core_groups g WHERE s.slots BETWEEN g.lo AND g.hi ORDER BY group_order LIMIT 1), 'other') AS cpu_group,
         coalesce((SELECT group_order FROM core_groups g WHERE s.slots BETWEEN g.lo AND g.hi ORDER BY group_order LIMIT 1), 9) AS group_order
  FROM ok o JOIN sel s ON s.year = o.year AND s.month_num = o.month_num AND s.page = 'omp' AND s.queue_mode = o.queue_mode
  WHERE o.core_groups IS NULL OR EXISTS (
          SELECT 1 FROM core_groups g WHERE list_contains(o.core_groups, g.cpu_group) AND s.slots BETWEEN g.lo AND g.hi))
SELECT request_id, cpu_group, CAST(group_order AS INTEGER) AS group_order, count(*) AS jobs,
       quantile_cont(w, 0.5) / 60.0 AS median_minutes
FROM picked GROUP BY ALL
