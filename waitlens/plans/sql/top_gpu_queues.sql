-- Five GPU labels with the highest median plus 'others'.
{selection}
{top}
SELECT year, month_num, queue_mode, queue_key, median_minutes, jobs, position FROM positioned WHERE page = 'gpu'
