-- Core groups holding at least one complete OMP row's core count.
{groups}
SELECT DISTINCT g.cpu_group, CAST(g.group_order AS INTEGER) AS group_order
FROM published_waits w JOIN core_groups g ON w.slots BETWEEN g.lo AND g.hi
WHERE w.job_class = 'OMP' AND w.job_type IS NOT NULL AND w.class_user IS NOT NULL AND w.class_own IS NOT NULL
  AND w.first_job_waiting_time IS NOT NULL AND w.month IS NOT NULL AND w.year IS NOT NULL AND w.day IS NOT NULL
  AND w.job_number IS NOT NULL AND w.slots IS NOT NULL
