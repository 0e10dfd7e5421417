-- Twenty owners with the highest median first-job wait per class and year.
, f AS (SELECT owner, job_class, acct_year AS year, count(*) AS first_jobs,
               quantile_cont(first_job_waiting_time, 0.5) AS median_wait FROM first_rows GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_class, year ORDER BY median_wait DESC, owner) AS INTEGER) AS rank
      FROM f WHERE first_jobs >= 10)
SELECT job_class, year, rank, owner, first_jobs, median_wait FROM r WHERE rank <= 20
