-- Top-queue bars with 'others' and the shared display unit for every answerable class-page request.
{selection}
{requests}
{groups}
, ok AS (SELECT * FROM validated WHERE status = 'ok' AND page IN ('gpu', 'mpi', 'omp', 'onep')),
picked AS (
  SELECT o.request_id, CASE WHEN o.page = 'gpu' THEN 5 ELSE 6 END AS k,
         CASE WHEN o.page = 'gpu' THEN s.job_type ELSE s.qname END AS queue_key, s.first_job_waiting_time AS w
  FROM ok o JOIN sel s ON s.year = o.year AND s.month_num = o.month_num AND s.page = o.page AND s.queue_mode = o.queue_mode
  WHERE o.page <> 'omp' OR o.core_groups IS NULL OR EXISTS (
          SELECT 1 FROM core_groups g WHERE list_contains(o.core_groups, g.cpu_group) AND s.slots BETWEEN g.lo AND g.hi)),
groups AS (SELECT request_id, k, queue_key, quantile_cont(w, 0.5) AS med, count(*) AS jobs FROM picked GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY med DESC, queue_key) AS rk FROM groups),
bars AS (
  SELECT request_id, queue_key, med, jobs FROM ranked WHERE rk <= k
  UNION ALL
  SELECT p.request_id, 'others', quantile_cont(p.w, 0.5), count(*)
  FROM picked p JOIN ranked r USING (request_id, queue_key) WHERE r.rk > r.k GROUP BY p.request_id),
u AS (SELECT *, max(med) OVER (PARTITION BY request_id) > 6000 AS hr,
             CAST(row_number() OVER (PARTITION BY request_id ORDER BY med, queue_key) AS INTEGER) AS position FROM bars)
SELECT request_id, queue_key, med / 60.0 AS median_minutes, jobs, position, CASE WHEN hr THEN 'hr' ELSE 'min' END AS unit,
       CASE WHEN hr THEN floor((med * 20 + 3600) / 7200) ELSE floor((med * 20 + 60) / 120) END / 10.0 AS display,
       printf('%.1f', CASE WHEN hr THEN floor((med * 20 + 3600) / 7200) ELSE floor((med * 20 + 60) / 120) END / 10.0)
         || ' ' || CASE WHEN hr THEN 'hr' ELSE 'min' END AS text
FROM u
