-- Median minutes per day of month on the MPI, OMP and 1-p pages.
{selection}
SELECT year, month_num, page, queue_mode, day, quantile_cont(first_job_waiting_time, 0.5) / 60.0 AS median_minutes, count(*) AS jobs
FROM sel WHERE page IN ('mpi', 'omp', 'onep') AND day IS NOT NULL GROUP BY ALL
