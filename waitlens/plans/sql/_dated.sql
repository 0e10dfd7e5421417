, dated AS (
  SELECT *, make_date(year, month_num, 1) + to_days(CAST(day - 1 AS INTEGER)) AS day_date FROM published_waits
  WHERE month_num IS NOT NULL AND day BETWEEN 1 AND 31 AND year BETWEEN 1 AND 9999
    AND month(make_date(year, month_num, 1) + to_days(CAST(day - 1 AS INTEGER))) = month_num),
daily AS (SELECT CAST(day_date AS DATE) AS day_date, job_class, count(*) AS jobs,
                 quantile_cont(first_job_waiting_time, 0.5) AS median_wait FROM dated GROUP BY ALL)
