-- Problems in the legacy wait extracts per file year.
{legacy}
, issues AS (
  SELECT src_year, 'all' AS issue FROM lpd
  UNION ALL SELECT src_year, 'null_wait' FROM lpd WHERE first_job_waiting_time IS NULL
  UNION ALL SELECT src_year, 'negative_wait' FROM lpd WHERE first_job_waiting_time < 0
  UNION ALL SELECT src_year, 'bad_year' FROM lpd WHERE y IS NULL
  UNION ALL SELECT src_year, 'year_mismatch' FROM lpd WHERE y IS NOT NULL AND y <> src_year
  UNION ALL SELECT src_year, 'bad_month' FROM lpd WHERE m IS NULL
  UNION ALL SELECT src_year, 'bad_day' FROM lpd WHERE NOT coalesce(d BETWEEN 1 AND 31, false)
  UNION ALL SELECT src_year, 'impossible_date' FROM lpd WHERE y IS NOT NULL AND m IS NOT NULL AND d BETWEEN 1 AND 31 AND real_date IS NULL
  UNION ALL SELECT src_year, 'empty_label' FROM lpd WHERE job_type IS NULL OR job_type = ''
  UNION ALL SELECT src_year, 'unknown_queue' FROM lpd WHERE class_user IS NULL AND class_own IS NULL)
SELECT src_year, issue, count(*) AS rows FROM issues GROUP BY ALL
