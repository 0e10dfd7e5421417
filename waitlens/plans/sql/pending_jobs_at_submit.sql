-- Jobs already waiting in the first job's queue when it was submitted (a plain range join).
, p AS (SELECT qname, ux_submission_time AS s, ux_start_time AS st FROM classified
        WHERE qname IS NOT NULL AND ux_start_time <> 0),
counted AS (
  SELECT f.qname AS q, f.ux_submission_time AS t, count(p.s) AS pending
  FROM (SELECT DISTINCT qname, ux_submission_time FROM first_rows WHERE qname IS NOT NULL) f
  LEFT JOIN p ON p.qname = f.qname AND p.s < f.ux_submission_time AND p.st > f.ux_submission_time
  GROUP BY ALL)
SELECT f.job_number, f.owner, f.qname, f.job_class, f.ux_submission_time AS submit_time, f.first_job_waiting_time,
       coalesce(c.pending, 0) AS pending
FROM first_rows f LEFT JOIN counted c ON c.q = f.qname AND c.t = f.ux_submission_time
