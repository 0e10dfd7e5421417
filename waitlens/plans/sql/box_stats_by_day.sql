-- Overview box plots per real day.
{selection}
, ov AS (SELECT * FROM sel WHERE page = 'overview' AND queue_mode = 'all'
         AND try_cast(make_date(year, month_num, 1) + INTERVAL (day - 1) DAY AS DATE) IS NOT NULL
         AND day BETWEEN 1 AND 31 AND month(make_date(year, month_num, 1) + INTERVAL (day - 1) DAY) = month_num),
pk AS (SELECT year, month_num, max(first_job_waiting_time) AS mx FROM ov GROUP BY ALL),
boxrows AS (SELECT ov.year, ov.month_num, ov.day, CASE WHEN pk.mx <= 5400 THEN 'min' ELSE 'hour' END AS unit,
                   CASE WHEN pk.mx <= 5400 THEN 60.0 ELSE 3600.0 END AS u, ov.first_job_waiting_time AS v
            FROM ov JOIN pk USING (year, month_num))
{box:year, month_num, day, unit, u}
SELECT year, month_num, day, unit, q1, median, q3, whisker_lo, whisker_hi, outliers, jobs FROM box
