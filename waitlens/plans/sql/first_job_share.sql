-- Share of examined records that are emitted first jobs.
, e AS (SELECT CAST(year(submit_date) AS INTEGER) AS year, CAST(month(submit_date) AS INTEGER) AS month_num, job_class,
               count(*) AS examined FROM examined GROUP BY ALL),
f AS (SELECT CAST(year(submit_date) AS INTEGER) AS year, CAST(month(submit_date) AS INTEGER) AS month_num, job_class,
             count(*) AS first_jobs FROM first_rows GROUP BY ALL)
SELECT e.year, e.month_num, e.job_class, e.examined, coalesce(f.first_jobs, 0) AS first_jobs,
       coalesce(f.first_jobs, 0) / e.examined AS share
FROM e LEFT JOIN f USING (year, month_num, job_class)
