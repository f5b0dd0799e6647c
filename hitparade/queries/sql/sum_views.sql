SELECT domain_code, page_title, sum(count_views)::BIGINT AS count_views
FROM view_counts GROUP BY ALL
