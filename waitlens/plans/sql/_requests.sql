, parsed AS (
  SELECT *, CASE WHEN regexp_full_match(year_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(year_text) AS INTEGER) END AS year,
         upper(substr(month_text, 1, 1)) || lower(substr(month_text, 2)) AS month
  FROM report_requests),
parsed2 AS (SELECT *, CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], month) AS INTEGER) AS month_num FROM parsed),
validated AS (
  SELECT p.*, CASE WHEN p.year IS NULL THEN 'bad_year' WHEN p.month_num IS NULL THEN 'bad_month'
                   WHEN NOT EXISTS (SELECT 1 FROM published_waits w WHERE w.year = p.year AND w.month_num = p.month_num) THEN 'no_data'
                   ELSE 'ok' END AS status
  FROM parsed2 p)
