-- MPI and OMP selections row by row in minutes.
{selection}
SELECT page, job_type, floor((first_job_waiting_time * 200 + 60) / 120) / 100.0 AS wait_minutes, day, month, year, job_number, slots
FROM sel WHERE page IN ('mpi', 'omp') AND queue_mode = 'all'
