SELECT hour_ts, count(*) AS row_count,
       strftime(hour_ts, '%Y') AS year, strftime(hour_ts, '%m') AS month,
       strftime(hour_ts, '%d') AS day, strftime(hour_ts, '%H') AS hour,
       strftime(hour_ts, '%Y/%Y-%m/pageviews-%Y%m%d-%H0000.gz') AS source_name,
       strftime(hour_ts, 'hourly/format=csv/year=%Y/month=%m/day=%d/hour=%H') AS hourly_folder,
       strftime(hour_ts, 'daily/format=csv/year=%Y/month=%m/day=%d') AS daily_folder
FROM view_counts GROUP BY hour_ts
