-- Decade bins of waits per year and class.
, b AS (SELECT year, job_class,
          CASE WHEN first_job_waiting_time = 0 THEN 0 WHEN first_job_waiting_time >= 1000000 THEN 7
               ELSE CAST(floor(log10(first_job_waiting_time)) AS INTEGER) + 1 END AS bin
        FROM published_waits),
c AS (SELECT year, job_class, bin, count(*) AS jobs FROM b GROUP BY ALL)
SELECT year, job_class, CAST(bin AS INTEGER) AS bin,
       ['0','1-9','10-99','100-999','1000-9999','10000-99999','100000-999999','1000000+'][bin + 1] AS bin_label,
       jobs, jobs / sum(jobs) OVER (PARTITION BY year, job_class) AS share
FROM c
