SELECT hour_ts, count(arrived_at) AS row_count, count(DISTINCT domain_code) AS domain_count,
       count(DISTINCT arrived_at) AS deliveries,
       count(*) FILTER (arrived_at > hour_ts + INTERVAL 120 MINUTE) AS late_rows,
       min(arrived_at) AS first_arrived_at,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN first_arrived_at <= hour_ts + INTERVAL 90 MINUTE THEN 'on_time'
            WHEN first_arrived_at <= hour_ts + INTERVAL 120 MINUTE THEN 'retried'
            ELSE 'late' END AS status
FROM all_hours LEFT JOIN view_counts USING (hour_ts)
GROUP BY hour_ts
