, lp AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(trim(day), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(day), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS d,
    CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], month) AS INTEGER) AS m
  FROM legacy_waits),
lpd AS (SELECT *, CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL AND d BETWEEN 1 AND 31
                          AND month(make_date(y, m, 1) + to_days(d - 1)) = m
                       THEN CAST(make_date(y, m, 1) + to_days(d - 1) AS DATE) END AS real_date FROM lp)
