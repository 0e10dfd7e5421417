-- Common table expressions for DuckDB that restate the published waits table W from the
-- input tables acct_records, queue_info and legacy_waits; query checks append a SELECT.
-- The first-job state is written as a running maximum of earlier end times.
WITH clean AS (
  SELECT * FROM acct_records
  WHERE ux_submission_time IS NOT NULL AND ux_start_time IS NOT NULL
    AND ux_end_time IS NOT NULL AND owner IS NOT NULL
),
classified AS (
  SELECT *,
    CASE WHEN coalesce(contains(options, 'gpus='), false) THEN 'GPU'
         WHEN slots = 1 THEN '1-p'
         WHEN coalesce(contains(granted_pe, 'tasks_per_node') OR contains(granted_pe, 'mpi_')
                       OR contains(granted_pe, 'mpi128'), false) THEN 'MPI'
         ELSE 'OMP' END AS job_class,
    CAST(make_timestamp(ux_submission_time * 1000000) AS DATE) AS submit_date
  FROM clean
  WHERE NOT coalesce(contains(granted_pe, 'mpi') AND pe_taskid IS NOT NULL AND pe_taskid <> 'None', false)
),
examined AS (
  SELECT * FROM classified WHERE year(submit_date) = acct_year
),
ordered AS (
  SELECT *, max(ux_end_time) OVER (
      PARTITION BY acct_year, owner, job_class
      ORDER BY ux_end_time, ux_submission_time, ux_start_time, job_number, task_number,
               qname NULLS FIRST, options NULLS FIRST, slots NULLS FIRST, granted_pe NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM examined
),
flagged AS (
  SELECT *, ux_submission_time > greatest(coalesce(prev_end, 0), 0) AS is_first FROM ordered
),
first_rows AS (
  SELECT *, ux_start_time - ux_submission_time AS first_job_waiting_time
  FROM flagged WHERE is_first AND ux_start_time - ux_submission_time >= 0
),
lookup AS (
  SELECT queuename, class_user, class_own, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY queuename ORDER BY line_no DESC) AS rn
    FROM queue_info WHERE queuename IS NOT NULL) WHERE rn = 1
),
extracted AS (
  SELECT
    CASE WHEN f.job_class = 'GPU' THEN
           (CASE WHEN contains(f.options, 'gpus=1') THEN 'GPU = 1 ' ELSE 'GPU > 1 ' END) || coalesce(f.qname, 'None')
         WHEN f.job_class = 'MPI' THEN 'MPI job ' || coalesce(f.qname, 'None')
         ELSE f.job_class || ' ' || coalesce(f.qname, 'None') END AS job_type,
    l.class_user, l.class_own,
    CAST(f.first_job_waiting_time AS BIGINT) AS first_job_waiting_time,
    strftime(f.submit_date, '%b') AS month,
    CAST(year(f.submit_date) AS INTEGER) AS year,
    CAST(day(f.submit_date) AS INTEGER) AS day,
    f.job_number, f.slots, f.job_class,
    coalesce(f.qname, 'None') AS qname,
    CAST(month(f.submit_date) AS INTEGER) AS month_num
  FROM first_rows f LEFT JOIN lookup l ON f.qname = l.queuename
),
legacy_decoded AS (
  SELECT
    CASE WHEN job_type <> '' THEN job_type END AS job_type,
    class_user, class_own,
    CAST(first_job_waiting_time AS BIGINT) AS first_job_waiting_time,
    month,
    CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(trim(day), '[+-]?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(trim(day), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS day,
    job_number, slots,
    CASE WHEN starts_with(job_type, 'GPU = 1 ') OR starts_with(job_type, 'GPU > 1 ') THEN 'GPU'
         WHEN starts_with(job_type, 'MPI job ') THEN 'MPI'
         WHEN starts_with(job_type, 'OMP ') THEN 'OMP'
         WHEN starts_with(job_type, '1-p ') THEN '1-p' END AS job_class,
    CASE WHEN starts_with(job_type, 'GPU = 1 ') OR starts_with(job_type, 'GPU > 1 ')
              OR starts_with(job_type, 'MPI job ') THEN substr(job_type, 9)
         WHEN starts_with(job_type, 'OMP ') THEN substr(job_type, 5)
         WHEN starts_with(job_type, '1-p ') THEN substr(job_type, 5) END AS qname,
    CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], month) AS INTEGER) AS month_num
  FROM legacy_waits
  WHERE src_year NOT IN (SELECT DISTINCT acct_year FROM acct_records)
),
published_waits AS (
  SELECT * FROM (SELECT * FROM extracted UNION ALL SELECT * FROM legacy_decoded)
  WHERE first_job_waiting_time >= 0 AND year IS NOT NULL AND job_type IS NOT NULL
)
