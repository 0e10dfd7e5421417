-- Class bars and daily boxes of every answerable overview request, each row paired with each request.
{selection}
{requests}
, ok AS (SELECT *, CASE wait_unit WHEN 'Seconds' THEN 1 WHEN 'Minutes' THEN 60 WHEN 'Hours' THEN 3600 END AS k
         FROM validated WHERE status = 'ok' AND page = 'overview'),
picked AS (
  SELECT o.request_id, s.first_job_waiting_time AS v, s.year, s.month_num, s.day,
         CASE WHEN s.job_class = '1-p' THEN '1-P' ELSE s.job_class END AS bar
  FROM ok o JOIN sel s ON s.year = o.year AND s.month_num = o.month_num AND s.page = 'overview' AND s.queue_mode = o.queue_mode
  WHERE coalesce(list_contains(o.classes, CASE WHEN s.job_class = '1-p' THEN '1-P' ELSE s.job_class END), false)
    AND (o.wait_lo IS NULL OR o.k IS NULL OR s.first_job_waiting_time >= o.wait_lo * o.k)
    AND (o.wait_hi IS NULL OR o.k IS NULL OR s.first_job_waiting_time <= o.wait_hi * o.k)),
real AS (
  SELECT request_id, CAST(day AS VARCHAR) AS bar, v FROM picked
  WHERE day BETWEEN 1 AND 31 AND month(make_date(year, month_num, 1) + to_days(CAST(day - 1 AS INTEGER))) = month_num),
boxrows AS (SELECT *, CASE WHEN max(v) OVER (PARTITION BY request_id) <= 5400 THEN 60.0 ELSE 3600.0 END AS u FROM real)
{box:request_id, bar, u}
SELECT request_id, 'class' AS chart, bar, 'min' AS unit, NULL AS q1, quantile_cont(floor((v * 200 + 60) / 120), 0.5) / 100.0 AS median,
       NULL AS q3, NULL AS whisker_lo, NULL AS whisker_hi, NULL AS outliers, count(*) AS jobs
FROM picked GROUP BY request_id, bar
UNION ALL
SELECT request_id, 'day', bar, CASE WHEN u = 60 THEN 'min' ELSE 'hour' END, q1, median, q3, whisker_lo, whisker_hi, outliers, jobs FROM box
