-- Distinct chooser values.
SELECT DISTINCT 'job_class' AS kind, CASE WHEN job_class = '1-p' THEN '1-P' ELSE job_class END AS value FROM published_waits WHERE job_class IS NOT NULL
UNION SELECT DISTINCT 'omp_label', job_type FROM published_waits WHERE contains(job_type, 'OMP')
UNION SELECT DISTINCT 'omp_slots', CAST(slots AS VARCHAR) FROM published_waits WHERE job_class = 'OMP' AND slots IS NOT NULL
UNION SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM published_waits WHERE year IS NOT NULL
