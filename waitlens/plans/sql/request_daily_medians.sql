-- Daily median line of every answerable class-page request.
{selection}
{requests}
{groups}
, ok AS (SELECT * FROM validated WHERE status = 'ok' AND page <> 'overview')
SELECT o.request_id, CASE WHEN o.page <> 'gpu' THEN 'all' WHEN s.job_type LIKE 'GPU = 1%' THEN 'GPU = 1' ELSE 'GPU > 1' END AS series,
       s.day, quantile_cont(s.first_job_waiting_time, 0.5) / 60.0 AS median_minutes, count(*) AS jobs
FROM ok o JOIN sel s ON s.year = o.year AND s.month_num = o.month_num AND s.page = o.page AND s.queue_mode = o.queue_mode
WHERE s.day IS NOT NULL AND (o.page <> 'omp' OR o.core_groups IS NULL OR EXISTS (
        SELECT 1 FROM core_groups g WHERE list_contains(o.core_groups, g.cpu_group) AND s.slots BETWEEN g.lo AND g.hi))
GROUP BY ALL
