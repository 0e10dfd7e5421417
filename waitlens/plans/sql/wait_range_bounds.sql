-- Wait slider unit and bounds per month.
, s AS (SELECT year, month_num, min(first_job_waiting_time) AS mn, max(first_job_waiting_time) AS mx
        FROM published_waits WHERE month_num IS NOT NULL GROUP BY ALL),
k AS (SELECT *, CASE WHEN mx >= 3600 THEN 3600 WHEN mx >= 60 THEN 60 ELSE 1 END AS k FROM s)
SELECT year, month_num, CASE k WHEN 3600 THEN 'Hours' WHEN 60 THEN 'Minutes' ELSE 'Seconds' END AS unit,
       CAST(floor(greatest(mn, 0) / k) AS BIGINT) AS range_lo, CAST(floor(mx / k) + 1 AS BIGINT) AS range_hi
FROM k
