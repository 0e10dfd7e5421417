-- Daily series of first jobs and median wait per class.
{dated}
SELECT day_date, job_class, jobs, median_wait FROM daily
