, keyed AS (
  SELECT year, month_num, page, queue_mode, CASE WHEN page = 'gpu' THEN job_type ELSE qname END AS queue_key,
         first_job_waiting_time, CASE WHEN page = 'gpu' THEN 5 ELSE 6 END AS k
  FROM sel WHERE page <> 'overview'),
groups AS (
  SELECT year, month_num, page, queue_mode, queue_key, k,
         quantile_cont(first_job_waiting_time, 0.5) AS med, count(*) AS jobs
  FROM keyed GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month_num, page, queue_mode ORDER BY med DESC, queue_key) AS rk
  FROM groups),
bars AS (
  SELECT year, month_num, page, queue_mode, queue_key, med, jobs FROM ranked WHERE rk <= k
  UNION ALL
  SELECT kd.year, kd.month_num, kd.page, kd.queue_mode, 'others', quantile_cont(kd.first_job_waiting_time, 0.5), count(*)
  FROM keyed kd JOIN ranked r USING (year, month_num, page, queue_mode, queue_key)
  WHERE r.rk > r.k GROUP BY ALL),
positioned AS (
  SELECT *, med / 60.0 AS median_minutes,
         CAST(row_number() OVER (PARTITION BY year, month_num, page, queue_mode ORDER BY med, queue_key) AS INTEGER) AS position
  FROM bars)
