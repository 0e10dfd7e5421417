, q AS (SELECT {keys}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, count(*) AS jobs
        FROM boxrows GROUP BY {keys}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q),
box0 AS (
  SELECT {keys},
         min(CASE WHEN b.v BETWEEN f.lo_f AND f.hi_f THEN b.v END) AS wlo,
         max(CASE WHEN b.v BETWEEN f.lo_f AND f.hi_f THEN b.v END) AS whi,
         count(*) FILTER (WHERE NOT (b.v BETWEEN f.lo_f AND f.hi_f)) AS outliers
  FROM boxrows b JOIN f USING ({keys}) GROUP BY {keys}),
box AS (
  SELECT {keys}, q1 / u AS q1, q2 / u AS median, q3 / u AS q3, wlo / u AS whisker_lo, whi / u AS whisker_hi,
         outliers, jobs
  FROM box0 JOIN f USING ({keys}))
