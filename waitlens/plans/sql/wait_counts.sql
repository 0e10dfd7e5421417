-- First jobs counted by everything but their job number, which names the first of those counted.
SELECT job_type, class_user, class_own, first_job_waiting_time, month, year, day, min(job_number) AS job_number, slots,
       job_class, qname, month_num, count(*) AS counted
FROM published_waits
GROUP BY job_type, class_user, class_own, first_job_waiting_time, month, year, day, slots, job_class, qname, month_num, job_number IS NULL
