-- Every W row for 'ALL' and again for its class export.
SELECT 'ALL' AS export, job_type, class_user, class_own, first_job_waiting_time, month, year, day, job_number, slots
FROM published_waits
UNION ALL
SELECT CASE WHEN starts_with(job_type, 'GPU') THEN 'GPU' WHEN starts_with(job_type, 'MPI') THEN 'MPI'
            WHEN starts_with(job_type, 'OMP') THEN 'OMP' ELSE 'OneP' END,
       job_type, class_user, class_own, first_job_waiting_time, month, year, day, job_number, slots
FROM published_waits
WHERE starts_with(job_type, 'GPU') OR starts_with(job_type, 'MPI') OR starts_with(job_type, 'OMP')
   OR starts_with(job_type, '1-p')
