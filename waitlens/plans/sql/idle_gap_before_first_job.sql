-- Submit minus the largest earlier end of the group, for each first job.
SELECT job_number, task_number, owner, job_class, acct_year AS year, ux_submission_time AS submit_time,
       first_job_waiting_time, ux_submission_time - prev_end AS idle_gap
FROM first_rows
