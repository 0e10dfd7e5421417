-- Shared-owned against buy-in-owned median waits.
, o AS (SELECT *, CASE WHEN class_own = 'shared' THEN 'shared' WHEN class_own = 'buyin' THEN 'buyin' ELSE 'unknown' END AS own
        FROM published_waits WHERE month_num IS NOT NULL),
g AS (SELECT year, month_num, job_class,
        count(*) FILTER (WHERE own = 'shared') AS shared_jobs,
        quantile_cont(first_job_waiting_time, 0.5) FILTER (WHERE own = 'shared') AS shared_median,
        count(*) FILTER (WHERE own = 'buyin') AS buyin_jobs,
        quantile_cont(first_job_waiting_time, 0.5) FILTER (WHERE own = 'buyin') AS buyin_median,
        count(*) FILTER (WHERE own = 'unknown') AS unknown_jobs,
        quantile_cont(first_job_waiting_time, 0.5) FILTER (WHERE own = 'unknown') AS unknown_median
      FROM o GROUP BY ALL)
SELECT *, CASE WHEN shared_median > 0 THEN buyin_median / shared_median END AS gap FROM g
