-- Exact repeats per accounting year.
, c AS (SELECT acct_year, job_number, count(*) AS n FROM acct_records GROUP BY job_number, task_number, owner, job_name, qname, hostname, granted_pe, slots, options, pe_taskid, ux_submission_time, ux_start_time, ux_end_time, failed, exit_status, ru_wallclock, cpu, maxvmem, acct_year, logged_at)
SELECT acct_year, sum(n) AS records, count(*) AS distinct_records, sum(n) - count(*) AS repeats,
       count(DISTINCT job_number) FILTER (WHERE n > 1) AS repeated_jobs
FROM c GROUP BY acct_year
