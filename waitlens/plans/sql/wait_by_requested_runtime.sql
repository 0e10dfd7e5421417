-- Median wait per requested run-time band.
, r AS (SELECT *, CASE WHEN NOT coalesce(contains(options, 'h_rt='), false) THEN NULL
                       ELSE regexp_extract(options, 'h_rt=([^,]*)', 1) END AS v FROM first_rows),
s AS (SELECT *, CASE WHEN regexp_full_match(v, '[0-9]+:[0-9]{2}:[0-9]{2}')
                       THEN CAST(split_part(v, ':', 1) AS BIGINT) * 3600 + CAST(split_part(v, ':', 2) AS BIGINT) * 60
                            + CAST(split_part(v, ':', 3) AS BIGINT)
                     WHEN regexp_full_match(v, '[0-9]+') THEN CAST(v AS BIGINT) END AS sec FROM r)
SELECT acct_year AS year, job_class,
       CASE WHEN sec IS NULL THEN 'none' WHEN sec <= 3600 THEN '<=1h' WHEN sec <= 43200 THEN '<=12h'
            WHEN sec <= 172800 THEN '<=48h' ELSE '>48h' END AS band,
       count(*) AS jobs, quantile_cont(first_job_waiting_time, 0.5) AS median_wait
FROM s GROUP BY ALL
