-- Latest year and month with data.
, y AS (SELECT max(year) AS latest_year FROM published_waits WHERE month_num IS NOT NULL)
SELECT latest_year, CAST(max(month_num) AS INTEGER) AS latest_month_num,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][max(month_num)] AS latest_month
FROM published_waits, y WHERE year = latest_year AND month_num IS NOT NULL GROUP BY latest_year
