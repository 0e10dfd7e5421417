-- Classes with data per month.
SELECT job_class, year, month_num, count(*) AS jobs FROM published_waits
WHERE month_num IS NOT NULL AND job_class IN ('GPU', 'MPI', 'OMP', '1-p') GROUP BY ALL
