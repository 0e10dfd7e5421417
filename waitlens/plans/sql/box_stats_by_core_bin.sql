-- MPI box plots per equal-width core bin, in hours.
{selection}
{bins}
, boxrows AS (SELECT year, month_num, queue_mode, CAST(bin_index AS INTEGER) AS bin_index, bin_label, 3600.0 AS u,
                     first_job_waiting_time AS v FROM binrows)
{box:year, month_num, queue_mode, bin_index, bin_label, u}
SELECT year, month_num, queue_mode, bin_index, bin_label, q1, median, q3, whisker_lo, whisker_hi, outliers, jobs FROM box
