-- Six queues with the highest median plus 'others' on the MPI, OMP and 1-p pages.
{selection}
{top}
SELECT year, month_num, page, queue_mode, queue_key, median_minutes, jobs, position FROM positioned WHERE page <> 'gpu'
