-- Median minutes per queue on the class pages, with the position by ascending median.
{selection}
, g AS (
  SELECT year, month_num, page, queue_mode, CASE WHEN page = 'gpu' THEN job_type ELSE qname END AS queue_key,
         quantile_cont(first_job_waiting_time, 0.5) / 60.0 AS median_minutes, count(*) AS jobs
  FROM sel WHERE page <> 'overview' GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY year, month_num, page, queue_mode ORDER BY median_minutes, queue_key) AS INTEGER) AS position
FROM g
