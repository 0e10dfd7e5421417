, pages AS (SELECT * FROM (VALUES ('overview', NULL), ('gpu', 'GPU'), ('mpi', 'MPI'), ('omp', 'OMP'), ('onep', '1-p')) t(page, cls)),
modes AS (SELECT * FROM (VALUES ('all'), ('shared'), ('buyin')) t(queue_mode)),
sel AS (
  SELECT w.*, p.page, m.queue_mode
  FROM published_waits w, pages p, modes m
  WHERE w.month_num IS NOT NULL
    AND (p.page = 'overview' OR w.job_class = p.cls)
    AND (p.page NOT IN ('omp', 'onep') OR (w.job_type IS NOT NULL AND w.class_user IS NOT NULL
         AND w.class_own IS NOT NULL AND w.first_job_waiting_time IS NOT NULL AND w.month IS NOT NULL
         AND w.year IS NOT NULL AND w.day IS NOT NULL AND w.job_number IS NOT NULL AND w.slots IS NOT NULL))
    AND (p.page <> 'omp' OR w.slots BETWEEN 2 AND 28 OR w.slots IN (32, 36))
    AND (m.queue_mode = 'all'
         OR (m.queue_mode = 'buyin' AND w.class_user = 'buyin' AND w.class_own = 'buyin')
         OR (m.queue_mode = 'shared' AND p.page = 'overview' AND w.class_user = 'shared')
         OR (m.queue_mode = 'shared' AND p.page <> 'overview' AND w.class_own = 'shared'))
),
grid AS (
  SELECT y.year, y.month_num, p.page, m.queue_mode
  FROM (SELECT DISTINCT year, month_num FROM published_waits WHERE month_num IS NOT NULL) y, pages p, modes m
)
