-- Class, tier, queue and date parts of each legacy row.
{legacy}
SELECT job_number, job_type, month,
  CASE WHEN job_type IS NULL OR job_type = '' THEN NULL WHEN starts_with(job_type, '1-p') THEN '1-P'
       WHEN starts_with(job_type, 'GPU') THEN 'GPU' WHEN starts_with(job_type, 'MPI') THEN 'MPI'
       WHEN starts_with(job_type, 'OMP') THEN 'OMP' ELSE job_type END AS overview_class,
  CASE WHEN starts_with(job_type, 'GPU = 1') THEN 'GPU = 1' WHEN starts_with(job_type, 'GPU') THEN 'GPU > 1' ELSE job_type END AS gpu_tier,
  replace(replace(replace(job_type, 'MPI job ', ''), 'OMP ', ''), '1-p ', '') AS queue,
  m AS month_num, d AS day_int, y AS year_int, real_date AS submit_date
FROM lpd
