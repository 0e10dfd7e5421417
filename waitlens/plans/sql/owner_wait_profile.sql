-- Per owner, class and year: first jobs, median and largest wait, examined records.
, f AS (SELECT owner, job_class, acct_year AS year, count(*) AS first_jobs,
               quantile_cont(first_job_waiting_time, 0.5) AS median_wait, max(first_job_waiting_time) AS max_wait
        FROM first_rows GROUP BY ALL),
e AS (SELECT owner, job_class, acct_year AS year, count(*) AS total_records FROM examined GROUP BY ALL)
SELECT f.*, e.total_records FROM f JOIN e USING (owner, job_class, year)
