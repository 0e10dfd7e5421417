, mpi AS (SELECT * FROM sel WHERE page = 'mpi'),
bounds AS (SELECT year, month_num, queue_mode, min(slots) AS lo, max(slots) AS hi FROM mpi GROUP BY ALL),
binned AS (
  SELECT m.*, b.lo, b.hi, greatest(CAST(floor((b.hi - b.lo) / 10) AS BIGINT), 1) AS w,
         least(CAST(floor((m.slots - b.lo) / greatest(CAST(floor((b.hi - b.lo) / 10) AS BIGINT), 1)) AS BIGINT), 9) AS bin_index
  FROM mpi m JOIN bounds b USING (year, month_num, queue_mode)),
labelled AS (
  SELECT *, CAST(lo + bin_index * w AS INTEGER) AS bin_lo,
         CAST(CASE WHEN bin_index = 9 THEN hi ELSE lo + (bin_index + 1) * w - 1 END AS INTEGER) AS bin_hi
  FROM binned),
binrows AS (SELECT *, CAST(bin_lo AS VARCHAR) || '-' || CAST(bin_hi AS VARCHAR) AS bin_label FROM labelled)
