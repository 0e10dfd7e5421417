-- Core-hours per queue and clock hour, each interval cut into its hours.
, r AS (SELECT DISTINCT * FROM classified WHERE qname IS NOT NULL AND ux_start_time <> 0),
i AS (SELECT qname, coalesce(slots, 0) AS slots, ux_submission_time AS b, ux_start_time AS e, 0 AS running FROM r
      UNION ALL SELECT qname, coalesce(slots, 0), ux_start_time, ux_end_time, 1 FROM r),
h AS (SELECT *, unnest(range(b // 3600, (e - 1) // 3600 + 1)) AS hour FROM i WHERE e > b)
SELECT qname, make_timestamptz(hour * 3600000000) AS hour,
       sum(slots * running * (least(e, (hour + 1) * 3600) - greatest(b, hour * 3600))) / 3600.0 AS running_core_hours,
       sum(slots * (1 - running) * (least(e, (hour + 1) * 3600) - greatest(b, hour * 3600))) / 3600.0 AS waiting_core_hours
FROM h GROUP BY qname, hour
