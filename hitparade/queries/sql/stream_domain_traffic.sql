SELECT hour_ts, domain_code,
       count(*) FILTER (NOT is_late) AS on_time_rows,
       coalesce(sum(count_views) FILTER (NOT is_late), 0)::BIGINT AS on_time_views,
       count(*) FILTER (is_late) AS late_rows,
       coalesce(sum(count_views) FILTER (is_late), 0)::BIGINT AS late_views
FROM (SELECT *, arrived_at > hour_ts + INTERVAL 120 MINUTE AS is_late FROM view_counts)
GROUP BY hour_ts, domain_code
