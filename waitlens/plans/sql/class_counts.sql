-- Records per accounting year and class after the sub-task drop, plus a yearly total.
SELECT acct_year, job_class, count(*) AS records FROM classified GROUP BY ALL
UNION ALL
SELECT acct_year, 'total', count(*) FROM classified GROUP BY ALL
