SELECT hour_ts::DATE AS view_date, domain_code, page_title, sum(count_views)::BIGINT AS count_views,
       count(*) AS source_rows, max(arrived_at) AS last_arrived_at
FROM view_counts GROUP BY ALL
