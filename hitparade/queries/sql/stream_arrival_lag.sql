SELECT date_trunc('hour', arrived_at) AS arrival_hour, domain_code, count(*) AS row_count,
       count(*) FILTER (arrived_at > hour_ts + INTERVAL 120 MINUTE) AS late_rows,
       max(date_sub('minute', hour_ts, arrived_at)) AS max_lag_minutes
FROM view_counts GROUP BY 1, 2
