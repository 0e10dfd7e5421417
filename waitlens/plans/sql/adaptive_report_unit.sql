-- One display unit per top-queue report and each bar's median in it.
{selection}
{top}
, u AS (SELECT *, max(med) OVER (PARTITION BY year, month_num, page, queue_mode) > 6000 AS hr FROM positioned)
SELECT year, month_num, page, queue_mode, queue_key, CASE WHEN hr THEN 'hr' ELSE 'min' END AS unit,
       CASE WHEN hr THEN floor((med * 20 + 3600) / 7200) ELSE floor((med * 20 + 60) / 120) END / 10.0 AS display,
       printf('%.1f', CASE WHEN hr THEN floor((med * 20 + 3600) / 7200) ELSE floor((med * 20 + 60) / 120) END / 10.0)
         || ' ' || CASE WHEN hr THEN 'hr' ELSE 'min' END AS text
FROM u
