-- Records per accounting year and quality issue.
, f AS (
  SELECT a.*, (a.qname IS NULL OR q.queuename IS NULL) AS unknown_queue
  FROM acct_records a LEFT JOIN (SELECT DISTINCT queuename FROM queue_info) q ON a.qname = q.queuename),
issues AS (
  SELECT acct_year, 'all' AS issue FROM f
  UNION ALL SELECT acct_year, 'null_submit' FROM f WHERE ux_submission_time IS NULL
  UNION ALL SELECT acct_year, 'null_start' FROM f WHERE ux_start_time IS NULL
  UNION ALL SELECT acct_year, 'null_end' FROM f WHERE ux_end_time IS NULL
  UNION ALL SELECT acct_year, 'null_owner' FROM f WHERE owner IS NULL
  UNION ALL SELECT acct_year, 'never_started' FROM f WHERE ux_start_time = 0
  UNION ALL SELECT acct_year, 'start_before_submit' FROM f WHERE ux_start_time > 0 AND ux_start_time < ux_submission_time
  UNION ALL SELECT acct_year, 'mpi_subtask' FROM f WHERE coalesce(contains(granted_pe, 'mpi') AND pe_taskid IS NOT NULL AND pe_taskid <> 'None', false)
  UNION ALL SELECT acct_year, 'unknown_queue' FROM f WHERE unknown_queue
  UNION ALL SELECT acct_year, 'other_year' FROM f WHERE year(CAST(make_timestamp(ux_submission_time * 1000000) AS DATE)) <> acct_year),
counts AS (SELECT acct_year, issue, count(*) AS rows FROM issues GROUP BY ALL),
rep AS (SELECT acct_year, 'repeated' AS issue, sum(n - 1) AS rows FROM (
          SELECT acct_year, count(*) AS n FROM acct_records
          GROUP BY job_number, task_number, owner, job_name, qname, hostname, granted_pe, slots, options, pe_taskid,
                   ux_submission_time, ux_start_time, ux_end_time, failed, exit_status, ru_wallclock, cpu, maxvmem,
                   acct_year, logged_at) WHERE n > 1 GROUP BY acct_year)
SELECT * FROM counts UNION ALL SELECT * FROM rep WHERE rows > 0
