WITH days AS (
    SELECT hour_ts::DATE AS view_date, list(hour(hour_ts)) AS delivered
    FROM delivered_hours GROUP BY 1
),
pages AS (
    SELECT hour_ts::DATE AS view_date, domain_code, page_title,
           map_from_entries(list((hour(hour_ts), views))) AS by_hour
    FROM (
        SELECT hour_ts, domain_code, page_title, sum(count_views)::BIGINT AS views
        FROM view_counts GROUP BY ALL
    )
    GROUP BY 1, 2, 3
)
SELECT view_date, domain_code, page_title,
       [if(list_contains(delivered, h), coalesce(by_hour[h], 0), NULL) FOR h IN range(24)]
           AS hourly_views,
       list_sum(hourly_views)::BIGINT AS total_views
FROM pages JOIN days USING (view_date)
