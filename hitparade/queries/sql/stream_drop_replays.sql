SELECT hour_ts, domain_code, page_title, count_views, total_response_size,
       min(arrived_at) AS arrived_at
FROM view_counts GROUP BY ALL
