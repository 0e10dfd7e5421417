-- MPI rows beyond 1.5 IQR of their selection.
{selection}
, mpi AS (SELECT * FROM sel WHERE page = 'mpi'),
q AS (SELECT year, month_num, queue_mode, quantile_cont(first_job_waiting_time, 0.25) AS q1,
             quantile_cont(first_job_waiting_time, 0.75) AS q3 FROM mpi GROUP BY ALL)
SELECT m.year, m.month_num, m.queue_mode, m.job_number, m.slots, m.first_job_waiting_time / 3600.0 AS wait_hours,
       q.q1 / 3600.0 AS q1, q.q3 / 3600.0 AS q3
FROM mpi m JOIN q USING (year, month_num, queue_mode)
WHERE m.first_job_waiting_time < q.q1 - 1.5 * (q.q3 - q.q1) OR m.first_job_waiting_time > q.q3 + 1.5 * (q.q3 - q.q1)
