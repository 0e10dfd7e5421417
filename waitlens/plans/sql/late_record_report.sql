-- Records logged more than a day after they ended.
, d AS (SELECT acct_year, CAST(month(CAST(make_timestamp(ux_end_time * 1000000) AS DATE)) AS INTEGER) AS end_month,
               epoch_us(logged_at) / 1e6 - ux_end_time AS delay
        FROM acct_records WHERE ux_end_time IS NOT NULL)
SELECT acct_year, end_month, count(*) AS records, count(*) FILTER (WHERE delay > 86400) AS late,
       max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY ALL
