-- First jobs and median wait by ISO weekday and UTC hour of submission.
SELECT job_class, CAST(isodow(submit_date) AS INTEGER) AS weekday,
       CAST(floor((ux_submission_time % 86400) / 3600) AS INTEGER) AS hour,
       count(*) AS jobs, quantile_cont(first_job_waiting_time, 0.5) AS median_wait
FROM first_rows GROUP BY ALL
