SELECT grain, period_start, report_folder,
       strftime(period_start, '%Y/%Y-%m/pageviews-%Y%m%d-%H0000.gz') AS first_source,
       count(arrived_at) AS input_rows,
       count(DISTINCT view_counts.hour_ts) = hour_count AS is_ready
FROM period_hours LEFT JOIN view_counts ON period_hours.hour_ts = view_counts.hour_ts
WHERE report_folder || '/_SUCCESS' NOT IN (SELECT object_path FROM report_objects)
GROUP BY grain, period_start, report_folder, hour_count
