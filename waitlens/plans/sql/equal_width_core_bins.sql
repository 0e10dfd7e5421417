-- Equal-width core bins of the MPI selections.
{selection}
{bins}
SELECT year, month_num, queue_mode, CAST(bin_index AS INTEGER) AS bin_index, bin_lo, bin_hi, bin_label, count(*) AS jobs
FROM binrows GROUP BY ALL
