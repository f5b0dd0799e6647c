SELECT hour_ts, domain_code, origin, count(*) AS row_count, sum(count_views)::BIGINT AS count_views
FROM (
    SELECT hour_ts, domain_code, count_views, 'kept' AS origin
    FROM view_counts ANTI JOIN hourly_files USING (hour_ts)
    UNION ALL
    SELECT hour_ts, domain_code, count_views,
           if(hour_ts IN (SELECT hour_ts FROM delivered_hours), 'replaced', 'added')
    FROM file_counts
)
GROUP BY ALL
